"""Column expressions for class labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Serving's exact (case-sensitive, untrimmed) spellings of the two classes.
POSITIVE_SPELLINGS = ("1", "tumor", "yes", "True")
NEGATIVE_SPELLINGS = ("0", "no_tumor", "no", "False")
POSITIVE_NAME = "tumor"
NEGATIVE_NAME = "no_tumor"

# Annotation spellings accepted after trimming and lower-casing.
POSITIVE_FOLDED = ("yes", "1", "tumor", "true")
NEGATIVE_FOLDED = ("no", "0", "no_tumor", "false")


def normalize_label(label: Column) -> Column:
    """Serving's class names: exact positive or negative spellings map to them; anything else is kept."""
    s = label.cast("string")
    return (F.when(s.isin(*POSITIVE_SPELLINGS), F.lit(POSITIVE_NAME))
            .when(s.isin(*NEGATIVE_SPELLINGS), F.lit(NEGATIVE_NAME))
            .otherwise(s))


def class_name(prediction: Column) -> Column:
    """Class name of a numeric prediction (1 is tumor, 0 is no_tumor)."""
    p = prediction.cast("int")
    return F.when(p == 1, F.lit(POSITIVE_NAME)).when(p == 0, F.lit(NEGATIVE_NAME))


def annotation_value(label: Column) -> Column:
    """1 or 0 for a usable annotation after trimming and case-folding; null otherwise."""
    s = F.lower(F.trim(label.cast("string")))
    return F.when(s.isin(*POSITIVE_FOLDED), F.lit(1)).when(s.isin(*NEGATIVE_FOLDED), F.lit(0))
