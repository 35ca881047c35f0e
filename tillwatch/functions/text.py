"""Parsing and normalization of free text entered by stores and users."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_extract_all,
    size,
    trim,
    zip_with,
)

from tillwatch.functions.columns import ColumnOrName, as_column

# Maps each package size unit used in the catalogue to its (conversion factor, base unit).
SIZE_UNITS = {"g": (1000, "mg"), "mg": (1, "mg"), "ml": (1, "ml"), "ct": (1, "ct")}
_SIZE_PATTERN = rf"([0-9]{{1,9}}(?:\.[0-9]{{1,6}})?) *({'|'.join(SIZE_UNITS)})"
_WORD_PATTERN = r"[0-9]+(?:\.[0-9]+)?\p{L}*|[\p{L}\p{M}]+"


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether `text` contains the literal `substring`, ignoring case. Return null for null input."""
    return as_column(text).rlike("(?iu)" + re.escape(substring))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and trim text, returning null if the result is empty."""
    return nullif(trim(lower(text)), lit(""))


def _size_label(amount: Column, unit: Column) -> Column:
    # Map lookups reference the expensive `unit` expression only twice; a `when` chain would repeat it per branch.
    factor, base_unit = (
        map_from_arrays(lit(list(SIZE_UNITS)), lit(list(values)))[unit]
        for values in zip(*SIZE_UNITS.values())
    )
    return concat((amount.try_cast("decimal(15,6)") * factor).cast("string"), base_unit)


def normalize_package_size(amount: ColumnOrName, unit: ColumnOrName) -> Column:
    """Normalize a package size to a canonical label, so that 3.5 g and 3500 mg compare equal.

    Return null if the amount is missing or the unit is not in `SIZE_UNITS`.
    """
    return _size_label(as_column(amount), trim(lower(unit)))


def parse_package_size(text: ColumnOrName) -> Column:
    """Parse text such as ' 3.50 G' into a canonical size label, or null unless it is exactly one amount and unit."""
    return _size_label(
        *(
            regexp_extract(trim(lower(text)), rf"\A{_SIZE_PATTERN}\z", group)
            for group in (1, 2)
        )
    )


def extract_first_size(*texts: ColumnOrName) -> Column:
    """The first package size that stands anywhere in the texts: '3.5g' for 'Blue Haze (3.5G)'; else empty."""
    return regexp_extract(
        lower(concat_ws("|", *texts)), rf"(?<![0-9./]){_SIZE_PATTERN}\b", 0
    )


def words(*texts: ColumnOrName) -> Column:
    """Tokenize the texts into lowercase words, in order. A size such as '3.5g' is one token; nulls are skipped."""
    return regexp_extract_all(lower(concat_ws(" ", *texts)), lit(_WORD_PATTERN), 0)


def word_bigrams(tokens: ColumnOrName) -> Column:
    """Return the space-separated bigrams of a token array."""
    count = greatest(size(tokens) - 1, lit(0))
    left_tokens = F.slice(tokens, 1, count)
    right_tokens = F.slice(tokens, 2, count)
    return zip_with(
        left_tokens, right_tokens, lambda left, right: concat_ws(" ", left, right)
    )
