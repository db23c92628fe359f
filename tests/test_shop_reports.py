import pytest

from compare import assert_same, duck_for
from tidewater.plans import shop_reports as r

CASES = [
    (r.order_line_shipping, r.ORDER_LINE_SHIPPING_SQL),
    (r.email_first_letters, r.EMAIL_FIRST_LETTERS_SQL),
    (r.event_time_parts, r.EVENT_TIME_PARTS_SQL),
    (r.email_parts, r.EMAIL_PARTS_SQL),
    (r.catalogue_sales, r.CATALOGUE_SALES_SQL),
    (r.unsold_products, r.UNSOLD_PRODUCTS_SQL),
    (r.update_causes, r.UPDATE_CAUSES_SQL),
    (r.purchases_by_state, r.PURCHASES_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def test_sql_functions_stay_in_the_jvm(spark, sf_tiny):
    plan = r.order_line_shipping(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quantity_maps_match_brute_force(spark, odd_dir):
    from tidewater import tables
    got = {row.order_id: (dict(row.quantities), row.looked_up)
           for row in r.order_quantity_maps(spark, odd_dir).collect()}
    for row in tables.read(spark, odd_dir, "shop_orders").collect():
        want = {}
        for item in row["items"] or []:
            if item["item_id"] is not None:
                want[item["item_id"]] = want.get(item["item_id"], 0) + (item["quantity"] or 0)
        assert got[row.order_id] == (want, want.get("M_PREM_K"))
