"""Built-in classifiers that assign coupons to report categories. Custom classifiers can be used instead."""

import re
import string
import unicodedata

from growthledger.operators.classify import OUTLIER, RowFunction

# Classify coupons by issue kind and benefit amount.
TERMS_CLASSIFIER_SQL = f"""
    CASE WHEN benefit > 20000 THEN '{OUTLIER}'
         WHEN issue_kind = 'MANUAL' THEN 'manual'
         WHEN benefit >= 3000 THEN 'premium'
         ELSE 'standard' END
"""
TERM_LABELS = ("manual", "premium", "standard")


def make_name_classifier(one_off_benefit: int = 10_000) -> RowFunction:
    """Build a classifier that labels spend detail rows by keywords in the coupon name.

    Names are entered manually and often contain full-width or decomposed characters. They are
    normalized to Unicode NFKC before matching, for which Spark has no built-in function.
    """
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    test_word_pattern = re.compile("(?<![a-z])test(?![a-z])")

    def classify_row(row):
        if row["coupon_name"] is None:
            return None
        name = unicodedata.normalize("NFKC", row["coupon_name"]).translate(ascii_lower)
        if test_word_pattern.search(name):
            return OUTLIER
        if (
            row["used_count"] == 1
            and row["benefit"] is not None
            and row["benefit"] >= one_off_benefit
        ):
            return "one_off"
        if "welcome" in name:
            return "welcome"
        return "gift" if "gift" in name or "선물" in name else "other"

    return classify_row
