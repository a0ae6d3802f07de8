"""PII detection and masking using built-in Spark functions, with no shuffle.

A regex finds candidate spans, a validator checks them, and context keywords raise or lower each
span's score. Every step is roughly linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from transitloom.llm import checksums
from transitloom.llm.expressions import let, null_to_empty, prefix_scan

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.2

# Keywords suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version|build|serial|order|invoice|isbn|sku|tracking|part|example|sample"
)
_CARD_WORDS = "card|visa|mastercard|amex|credit|debit|carte|karte|kreditkarte|tarjeta"
_PHONE_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|tél|teléfono|móvil"
)
_SECRET_WORDS = (
    r"(?:\w*_|api|access|auth)?(?:token|key|secret|password|passwd|pwd|bearer)"
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
}
_IBAN = "|".join(
    rf"(?:{countries})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Leftmost, non-overlapping matches of `pattern` that pass the `confirm` validator get `score` as
    their initial score. `supporting_words` is a regex alternation of keywords that boost the score.
    `sign` is a cheap prefilter pattern found in every match; texts without it are skipped.
    """

    kind: str
    sign: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str


# These scores are high enough that negative context never drops a match. The possessive quantifiers
# and lookbehinds don't affect results; they prevent quadratic time or stack overflow on long
# alphanumeric runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        "mail|email|contact|write|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        checksums.is_ip_address,
        0.7,
        "ip|address|host|server|client|login|adresse",
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        checksums.is_card_number,
        0.8,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: checksums.has_digit_count(match, 9, 15),
        0.7,
        _PHONE_WORDS,
    ),
)

# High-scoring matches count unless negative context drops them; low-scoring ones need supporting
# context. The embedded kinds catch values next to other digits, where the base patterns overmatch.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        rf"\b(?:{_IBAN})\b",
        checksums.passes_mod_97,
        0.8,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "embedded_card",
        "[0-9]{4}",
        r"(?<![\w.-])(?:[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        r"|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5})\b",
        checksums.passes_luhn,
        0.6,
        _CARD_WORDS,
    ),
    Recognizer(
        "embedded_phone",
        r"\+[0-9]",
        r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        lambda match: checksums.has_digit_count(match, 9, 15),
        0.6,
        _PHONE_WORDS,
    ),
    Recognizer(
        "national_phone",
        "[0-9]{2}",
        r"(?<![\w+.-])(?:\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})\b",
        lambda match: checksums.has_digit_count(match, 9, 12),
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        "[0-9]-[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        checksums.is_social_security_number,
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "access_key",
        "AKIA|ASIA|AIza|xox|_",
        r"\b(?:A[KS]IA[0-9A-Z]{16}\b|(?:AIza|gh[opsur]_|[rs]k_live_|xox[abpr]-)[\w-]{20,}+)",
        lambda match: lit(True),
        0.8,
        _SECRET_WORDS,
    ),
    Recognizer(
        "secret",
        "[0-9][A-Za-z]|[A-Za-z][0-9]",
        r"(?<![\w+/-])[\w+/-]{16,}+=?=?",
        lambda match: regexp_count(match, lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) >= 2,
        0.4,
        _SECRET_WORDS,
    ),
)


def _contains_keyword(context: Column, keywords: str) -> Column:
    return context.rlike(rf"(?iU)\b(?:{keywords})s?\b").cast("int")


def _match_end_offsets(
    gaps: Column, matches: Column, length_fn: Callable[[Column], Column]
) -> Column:
    """Return the end offset of each match, given the unmatched text preceding it in `gaps`."""
    lengths = transform(matches, lambda match, i: length_fn(gaps[i]) + length_fn(match))
    return prefix_scan(lengths, lambda acc, x: acc + x)


def _candidate_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one span per match, or null if the prefilter fails. Invalid matches score null."""

    def score_match(match: Column, before: Column, after: Column) -> Column:
        context = concat_ws(
            " ", right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))
        )
        boost = SUPPORT * _contains_keyword(context, recognizer.supporting_words)
        adjusted = (
            recognizer.score
            + boost
            - DOUBT * _contains_keyword(context, _NEGATIVE_CONTEXT_WORDS)
        )
        return when(recognizer.confirm(match), F.round(least(adjusted, lit(1.0)), 2))

    def build_spans(parts: Column) -> Column:
        gaps, matches = parts["gaps"], parts["matches"]

        def to_span(ends: Column, match: Column, i: Column) -> Column:
            return struct(
                lit(rank).alias("rank"),
                lit(recognizer.kind).alias("kind"),
                (ends["chars"][i] - F.length(match)).alias("start"),
                ends["chars"][i].alias("end"),
                (ends["bytes"][i] - octet_length(match)).alias("byte_start"),
                ends["bytes"][i].alias("byte_end"),
                score_match(match, gaps[i], gaps[i + 1]).alias("score"),
            )

        end_offsets = struct(
            _match_end_offsets(gaps, matches, F.length).alias("chars"),
            _match_end_offsets(gaps, matches, octet_length).alias("bytes"),
        )
        return let(
            end_offsets,
            lambda ends: transform(matches, lambda m, i: to_span(ends, m, i)),
        )

    segments = struct(
        split(text, recognizer.pattern).alias("gaps"),
        regexp_extract_all(text, lit(recognizer.pattern), 0).alias("matches"),
    )
    return when(text.rlike(recognizer.sign), let(segments, build_spans))


def _drop_nested_spans(spans: Column, is_exempt: Callable[[Column], Column]) -> Column:
    """Sort spans by start offset and drop non-exempt spans contained in an earlier one."""
    keyed = transform(spans, lambda s: struct(s["start"], -s["end"], s.alias("span")))

    def drop_nested(sorted_spans: Column) -> Column:
        ends = transform(sorted_spans, lambda span: span["end"])
        return let(
            prefix_scan(ends, greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda s, i: is_exempt(s)
                | (i == 0)
                | (s["end"] > get(max_ends, i - 1)),
            ),
        )

    return let(sort_array(keyed)["span"], drop_nested)


def detect_pii_spans(
    text: Column | str,
    min_score: float = MIN_SCORE,
    extra_recognizers: Sequence[Recognizer] = EXTRA_RECOGNIZERS,
) -> Column:
    """Return the PII spans in a text, sorted by recognizer order and then by start offset.

    Each span has `kind`, `score`, code point offsets `start` and `end`, and UTF-8 offsets
    `byte_start` and `byte_end`. End offsets are exclusive. Spans from different base recognizers
    may overlap. A span from an extra recognizer is dropped if another span contains it. Null or
    empty text yields no spans.
    """

    def find_spans(valid_text: Column) -> Column:
        recognizers = enumerate([*BASE_RECOGNIZERS, *extra_recognizers])
        candidates = array(
            *(_candidate_spans(valid_text, r, rank) for rank, r in recognizers)
        )
        spans = F.filter(
            flatten(array_compact(candidates)), lambda s: s["score"] >= min_score
        )
        return sort_array(
            _drop_nested_spans(spans, lambda s: s["rank"] < len(BASE_RECOGNIZERS))
        )

    return let(make_valid_utf8(null_to_empty(text)), find_spans)


def mask_spans(text: Column | str, spans: Column) -> Column:
    """Replace each span in the text with a `[KIND]` placeholder. Null text stays null.

    Nested spans are covered by the outer placeholder; partially overlapping spans each get one.
    """

    def apply_masks(text_bytes: Column, outer_spans: Column) -> Column:
        def prev_end(i: Column) -> Column:
            return coalesce(get(outer_spans, i - 1)["byte_end"], lit(0))

        def mask_segment(span: Column, i: Column) -> Column:
            gap = substr(text_bytes, prev_end(i) + 1, span["byte_start"] - prev_end(i))
            return concat(gap.cast("string"), lit("["), upper(span["kind"]), lit("]"))

        suffix = substr(text_bytes, prev_end(size(outer_spans)) + 1).cast("string")
        return concat(array_join(transform(outer_spans, mask_segment), ""), suffix)

    # Slice by byte offset, since slicing by code point rescans the text from the start.
    inputs = struct(
        make_valid_utf8(text).cast("binary").alias("raw"),
        _drop_nested_spans(spans, lambda span: lit(False)).alias("outer"),
    )
    return let(inputs, lambda args: apply_masks(args["raw"], args["outer"]))


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return `doc_id` and `spans` for each input row. See `detect_pii_spans` for the fields."""
    return docs.select("doc_id", detect_pii_spans("text", min_score).alias("spans"))


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Mask PII in the `text` column, preserving all rows and columns. Null text stays null."""
    return docs.withColumn(
        "text", mask_spans("text", detect_pii_spans("text", min_score))
    )
