"""Text encoding repair and normalization."""

from __future__ import annotations

import json
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    coalesce,
    encode,
    from_json,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    try_validate_utf8,
    when,
)

# Characters produced when common UTF-8 lead bytes are decoded as Latin-1.
MOJIBAKE_MARKERS = "ÃÂâ"

# No character beyond the first two Unicode planes decomposes into ASCII.
_FOLDABLE_CODE_POINTS = range(0x20000)


@cache
def ascii_folding() -> tuple[dict[str, str], dict[str, str]]:
    """Build ASCII folding lookup tables: lowercase, apply NFKD, then drop non-ASCII characters.

    Each step acts on characters independently, so these tables can replace the normalizer that Spark lacks.
    Returns the single-character mappings ('É' to 'e') and the multi-character mappings
    ('ﬁ' to 'fi'). Characters that are unchanged or dropped entirely are omitted.
    """
    single_char_map, multi_char_map = {}, {}
    for char in map(chr, _FOLDABLE_CODE_POINTS):
        folded = "".join(
            filter(str.isascii, unicodedata.normalize("NFKD", char.lower()))
        )
        if folded and folded != char:
            (single_char_map if len(folded) == 1 else multi_char_map)[char] = folded
    return single_char_map, multi_char_map


def repair_mojibake(text: Column) -> Column:
    """Repair one layer of mojibake caused by decoding UTF-8 as Latin-1. Other text is unchanged."""
    candidate = when(
        text.rlike(rf"(?s)\A(?=.*?[{MOJIBAKE_MARKERS}])[\x00-\xFF]*+\z"), text
    )
    return coalesce(
        try_validate_utf8(encode(candidate, "ISO-8859-1").cast("string")), text
    )


def _fold_to_ascii(text: Column) -> Column:
    single_char_map, multi_char_map = ascii_folding()
    translated = translate(
        text, "".join(single_char_map), "".join(single_char_map.values())
    )
    chunks = regexp_extract_all(
        translated, lit(rf"([\x00-\x7F]+|[{''.join(multi_char_map)}])")
    )
    expansions = from_json(
        lit(json.dumps(multi_char_map, ensure_ascii=False)), "map<string,string>"
    )
    return array_join(
        transform(
            chunks,
            lambda chunk: when(F.ascii(chunk) < 128, chunk).otherwise(
                expansions[chunk]
            ),
        ),
        "",
    )


def standardize(text: Column) -> Column:
    """Repair the encoding, lowercase, decompose (NFKD) and drop non-ASCII characters.

    Whitespace is preserved. Two common cases have fast paths: ASCII text is only lowercased, and text whose
    non-ASCII characters are all accented Latin-1 letters, which cannot be mojibake, is only translated.
    """
    single_char_map, _ = ascii_folding()
    letters = "".join(
        char for char in single_char_map if char.isascii() or "À" <= char <= "ÿ"
    )
    return (
        when(octet_length(text) == char_length(text), lower(text))
        .when(
            text.rlike(rf"\A[\x00-\x7F{letters}]*+\z"),
            translate(text, letters, "".join(map(single_char_map.get, letters))),
        )
        .otherwise(_fold_to_ascii(repair_mojibake(text)))
    )


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null, since a CSV export cannot distinguish the two."""
    return when(text != "", text)


def digits_only(text: Column) -> Column:
    """Remove all characters except the digits 0-9, preserving leading zeros."""
    return regexp_replace(text, "[^0-9]+", "")
