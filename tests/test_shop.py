import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from tidewater.plans import shop

CASES = [
    (shop.profile_user_nulls, shop.USER_NULL_PROFILE_SQL),
    (shop.distinct_events, shop.DISTINCT_EVENTS_SQL),
    (shop.latest_row_per_user, shop.LATEST_ROW_PER_USER_SQL),
    (shop.purchase_revenue, shop.PURCHASE_REVENUE_SQL),
    (shop.revenue_by_source, shop.REVENUE_BY_SOURCE_SQL),
    (shop.revenue_by_source_daily, shop.REVENUE_BY_SOURCE_DAILY_SQL),
    (shop.revenue_stats_by_source, shop.REVENUE_STATS_BY_SOURCE_SQL),
    (shop.daily_event_flags, shop.DAILY_EVENT_FLAGS_SQL),
    (shop.distinct_users_per_event, shop.DISTINCT_USERS_PER_EVENT_SQL),
    (shop.order_category_flags, shop.ORDER_CATEGORY_FLAGS_SQL),
    (shop.order_items_with_catalogue, shop.ORDER_ITEMS_WITH_CATALOGUE_SQL),
    (shop.top_products_by_revenue, shop.TOP_PRODUCTS_BY_REVENUE_SQL),
    (shop.abandoned_carts, shop.ABANDONED_CARTS_SQL),
    (shop.abandoned_items, shop.ABANDONED_ITEMS_SQL),
    (shop.mattress_size_options, shop.MATTRESS_SIZE_OPTIONS_SQL),
    (shop.user_history, shop.USER_HISTORY_SQL),
    (shop.clickpaths, shop.CLICKPATHS_SQL),
    (shop.normalize_user_emails, shop.NORMALIZE_USER_EMAILS_SQL),
    (shop.clean_users, shop.CLEAN_USERS_SQL),
    (shop.king_items, shop.KING_ITEMS_SQL),
    (shop.pivot_item_quantities, shop.PIVOT_ITEM_QUANTITIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)
