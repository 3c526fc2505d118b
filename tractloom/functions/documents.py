"""Strict parsing of whole JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STRICT_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                         'columnNameOfCorruptRecord', 'damaged')"""


def parse_strict_json(json_col: str, schema: str) -> Column:
    """Parse a JSON column, returning null unless it contains exactly one value matching ``schema``.

    ``from_json`` stops at the end of the first value and keeps partial results. Wrapping the input
    in an envelope detects both cases: the envelope parses to exactly its two keys only if the input
    is not truncated and has no trailing content. The second key is a sentinel derived from the
    input's hash, so the input cannot spoof it.
    """
    sentinel_key = f"string(xxhash64({json_col}))"
    envelope = f"""from_json(concat('{{"members":{{"values":[', {json_col}, '],"', {sentinel_key}, '":[]}}}}'),
        'members map<string, array<{schema}>>, damaged string', {_STRICT_OPTIONS})"""
    return expr(f"""transform(array({envelope}), parsed -> IF(
              parsed.damaged IS NULL AND map_keys(parsed.members) = array('values', {sentinel_key})
                  AND size(parsed.members['values']) = 1,
              parsed.members['values'][0], NULL))[0]""")
