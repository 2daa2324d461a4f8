"""Campus codes carried inside incident numbers."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A number starts with two decimal digits (any script) and then the campus code: 2 or 3
# capitals. Only the start is anchored, so 24MCTR1 reads as MCT.
NUMBER_CODE_PATTERN = r"^\p{Nd}{2}([A-Z]{2,3})"


def code_from_number(number: Column | str) -> Column:
    """The campus code read from an incident number, or '' when there is none."""
    c = F.col(number) if isinstance(number, str) else number
    return F.regexp_extract(F.coalesce(c, F.lit("")), NUMBER_CODE_PATTERN, 1)


def fold_code_text(text: str) -> str:
    """Comparison form of an offense code: accents dropped, lower case, punctuation runs as one space."""
    decomposed = unicodedata.normalize("NFD", text)
    bare = unicodedata.normalize("NFC", "".join(ch for ch in decomposed if not unicodedata.combining(ch)))
    return re.sub(r"[\W_]+", " ", bare.lower()).strip()


def offense_variant_key(code: Column | str) -> Column:
    """``fold_code_text`` of a code column, in Arrow batches (Spark has no accent folding)."""
    return _fold_codes(F.col(code) if isinstance(code, str) else code)


@pandas_udf(StringType())
def _fold_codes(codes: pd.Series) -> pd.Series:
    return codes.map(lambda t: None if t is None else fold_code_text(t))
