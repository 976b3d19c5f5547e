"""Encoding repair and normalisation for place names and sheet headers."""

import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

from fleetmix.functions.sql import listed, literal

NON_LATIN_1_PATTERN = r"[^\x00-\xFF]"


def ascii_upper(text: str) -> str:
    """Convert a-z to upper case, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def nearest_label(text: str, labels: Iterable[str]) -> str:
    """Return a struct of the `label` nearest to the upper-cased text and its edit `distance`."""
    candidate = f"named_struct('distance', levenshtein({ascii_upper(text)}, known), 'label', known)"
    return f"array_min(transform(array({listed(map(literal, labels))}), known -> {candidate}))"


def repair_encoding(text: str) -> str:
    """Fix one round of mojibake from decoding UTF-8 as Latin-1. Other text is left unchanged."""
    decoded = f"try_validate_utf8(string(encode({text}, 'ISO-8859-1')))"
    return f"IF({text} RLIKE {literal(NON_LATIN_1_PATTERN)}, {text}, coalesce({decoded}, {text}))"


def strip_accents(text: str) -> str:
    """Return the text in Unicode NFD form with combining marks removed."""
    if text.isascii():
        return text
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


def normalise_text(text: str) -> Column:
    """Normalise text to words of A-Z and 0-9 separated by single spaces. Null becomes empty.

    Spark has no Unicode normalisation, so accents are stripped from non-ASCII text in a Python UDF.
    Apply this after aggregation rather than to every raw row.
    """

    @arrow_udf("string")
    def strip_accents_udf(texts: pa.Array) -> pa.Array:
        stripped = pa.array(
            map(strip_accents, texts.drop_null().to_pylist()), texts.type
        )
        return pc.replace_with_mask(texts, texts.is_valid(), stripped)

    raw_text = expr(text)
    non_ascii_text = when(octet_length(raw_text) > length(raw_text), raw_text)
    unaccented = coalesce(strip_accents_udf(non_ascii_text), raw_text, lit(""))
    words = trim(regexp_replace(unaccented, "[^A-Za-z0-9]+", " "))
    return translate(words, string.ascii_lowercase, string.ascii_uppercase)


def normalise_headers(headers: Iterable[str]) -> list[str]:
    """Convert headers to ASCII snake case, suffixing duplicates with `_2`, `_3` and so on."""
    seen: Counter[str] = Counter()
    names = []
    for header in headers:
        name = re.sub("[^a-z0-9]+", "_", strip_accents(header).lower()).strip("_")
        seen[name] += 1
        names.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
    return names
