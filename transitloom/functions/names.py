"""Stop name normalization for matching across publishers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    transform,
    translate,
    try_element_at,
)

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"
_LIGATURES = {"æ": "ae", "œ": "oe", "ß": "ss"}

# French abbreviations that are common in stop names.
ABBREVIATIONS = {
    "av": "avenue",
    "bd": "boulevard",
    "pl": "place",
    "rte": "route",
    "st": "saint",
    "ste": "sainte",
}

# Tokens that don't identify a location: articles and generic stop descriptors.
ARTICLES = ["d", "de", "des", "du", "l", "la", "le", "les"]
STOP_WORDS = ["arret", "bis", "halte", "provisoire", "station"]


def name_key(name: Column) -> Column:
    """Build a matching key from a name's sorted, distinct tokens; null if no tokens remain.

    Lowercase the name, strip accents and punctuation, expand abbreviations, and drop articles and
    stop words.
    """
    text = translate(regexp_replace(lower(name), r"\p{M}", ""), _ACCENTED, _UNACCENTED)
    for ligature, replacement in _LIGATURES.items():
        text = replace(text, lit(ligature), lit(replacement))
    expansions = map_from_arrays(
        lit(list(ABBREVIATIONS)), lit(list(ABBREVIATIONS.values()))
    )
    tokens = transform(
        regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0),
        lambda token: coalesce(try_element_at(expansions, token), token),
    )
    key = array_join(sort_array(array_except(tokens, lit(ARTICLES + STOP_WORDS))), " ")
    return nullif(key, lit(""))
