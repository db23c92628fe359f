"""Text helpers: email checks and parts, numeric text, masking, search words."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Pattern an email address must match to pass the customer feed's email rule.
EMAIL_PATTERN = r"^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def email_domain(col) -> Column:
    """Everything after the first '@'; '' when there is none; null stays null."""
    c = _c(col)
    at = F.instr(c, "@")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(at > 0, F.substr(c, at + 1)).otherwise(F.lit("")))


def numeric_text(col) -> Column:
    """Text read as a decimal number (DOUBLE); unreadable or empty text gives null."""
    return _c(col).try_cast("double")


def mask_keep_last(col, keep: int = 2, mask_char: str = "*") -> Column:
    """Replace all but the last ``keep`` characters by ``mask_char``, keeping the length."""
    c = _c(col).cast("string")
    return F.concat(F.repeat(F.lit(mask_char), F.greatest(F.length(c) - keep, F.lit(0))),
                    F.substring(c, -keep, keep) if keep else F.lit(""))


def search_words(col) -> Column:
    """The words of a text for searching, in lower case; '-', '/' and '_' part words, other marks are left out."""
    parted = F.translate(F.lower(_c(col)), "-/_", "   ")
    return F.array_remove(F.split(F.regexp_replace(parted, r"[^\p{L}\p{M}\p{N} ]", ""), " +"), "")
