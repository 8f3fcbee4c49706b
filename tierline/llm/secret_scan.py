"""Secret detection in text, using three fixed formats and a guessability estimate.

A value in a credential context, such as an assignment, a command-line flag or a URL, is a secret
if it is hard to guess. This separates real passwords from placeholders and from prose that
follows the word "secret". The scan is a single pass over the texts with no shuffle.
"""

import re
import string
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, make_valid_utf8

from tierline.llm.frames import configure_arrow_batch_size
from tierline.llm.guess_cost import (
    COMMON_PASSWORDS,
    LONGEST_WORD,
    SHORTEST_WORD,
    guess_bits,
)
from tierline.scratch import materialize

# Fixed formats as (kind, pattern, capture group of the value, minimum value length).
SECRET_FORMATS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
FORMAT_KINDS = tuple(kind for kind, *_ in SECRET_FORMATS)
CREDENTIAL_KIND = "credential"

_NAME_PATTERN = (
    "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?"
    "|(?:api|access|auth|private|signing|encryption)[_ -]?key"
)
_VALUE_PATTERN = r"""(?:"([^"\n]++)"|'([^'\n]++)'|["']?([^\s"']*[^\s"',;.]))"""
# Credential contexts. In each pattern, the last matched group captures the value.
_CONTEXT_PATTERNS = (
    rf"""(?:{_NAME_PATTERN})(?:[_.-][\w.-]{{1,32}})?["']?[ \t]*+(?::=|=>|[:=])[ \t]*+{_VALUE_PATTERN}""",
    rf"\b(?:{_NAME_PATTERN}) (?:is|was):? {_VALUE_PATTERN}",
    rf"(?:--(?:{_NAME_PATTERN})|\bbearer) ++{_VALUE_PATTERN}",
    r"://[^\s:/@]*+:([^\s/@]++)@",
)
# Values that only reference a secret: variables, template fields, calls and lookups.
_REFERENCE_PATTERN = r"\$[{(]|\$[A-Z_]+$|\{\{|%\(|<.*>$|[a-z_.]+[(\[]$|[a-z_.]+\(\w*\)$"
_PREFILTER_PATTERN = rf"(?i:{_NAME_PATTERN}|bearer)|://|AKIA|[0-9a-f]{{24}}"

_SPAN_ARROW_TYPES = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "guess_bits": pa.float64(),
}


def get_frequent_words(docs: DataFrame, max_words: int = 30_000) -> list[str]:
    """Return the most frequent words in the whole corpus, for use as an attacker's dictionary.

    At most ``max_words`` are returned. Words tied on frequency are included or excluded together.
    Words that occur only once are always excluded, since they may be secrets themselves.
    """
    configure_arrow_batch_size(docs.sparkSession)
    word_counts = materialize(
        docs.select(make_valid_utf8("text").alias("text"))
        .mapInArrow(_count_words, "word string, uses bigint")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .where("uses > 1")
    )
    # A corpus of n words has at most sqrt(2n) distinct frequencies, which bounds this window.
    running_total = F.sum("count").over(
        Window.partitionBy(lit(0)).orderBy(desc("uses"))
    )
    histogram = word_counts.groupBy("uses").count().withColumn("words", running_total)
    min_frequency = (
        histogram.where(col("words") <= max_words).agg(F.min("uses")).first()[0]
    )
    top_words = word_counts.where(col("uses") >= lit(min_frequency)).collect()
    return [
        row.word for row in sorted(top_words, key=lambda row: (-row.uses, row.word))
    ]


def find_secrets(
    docs: DataFrame, words: Sequence[str] = (), min_bits: float = 27.0
) -> DataFrame:
    """Add ``secrets``: spans of ``kind``, ``start``, ``end`` and the value's ``guess_bits``.

    The kinds ``assign``, ``access`` and ``hex`` are the leftmost matches of ``SECRET_FORMATS``,
    regardless of guess cost. A ``credential`` is a value in a credential context that takes at
    least ``2 ** min_bits`` guesses for an attacker who tries common passwords and then ``words``.
    Offsets are in code points. Spans are ordered by start, then by kind as listed here; spans of
    different kinds may overlap.

    Each row is scanned in full and independently, so ids and duplicate rows do not matter. A null
    or empty text has no spans.
    """
    configure_arrow_batch_size(docs.sparkSession)
    wordlist = list(dict.fromkeys([*COMMON_PASSWORDS, *words]))

    @arrow_udf("array<struct<kind: string, start: int, end: int, guess_bits: double>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {word: rank for rank, word in enumerate(wordlist, 1)}
        for texts in batches:
            spans = [[] for _ in range(len(texts))]
            candidate_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN)
            )
            for row in candidate_rows.to_pylist():
                spans[row] = _scan_text(texts[row].as_py(), ranks, min_bits)
            yield pa.array(spans, pa.list_(pa.struct(_SPAN_ARROW_TYPES)))

    return docs.withColumn("secrets", scan(make_valid_utf8("text")))


def _scan_text(text: str, ranks: Mapping[str, int], min_bits: float) -> list[tuple]:
    candidates = [
        (kind, *match.span(), match[group])
        for kind, pattern, group, min_length in SECRET_FORMATS
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    context_matches = {
        (CREDENTIAL_KIND, *match.span(match.lastindex), match[match.lastindex])
        for pattern in _CONTEXT_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII | re.IGNORECASE)
        if not re.match(_REFERENCE_PATTERN, match[match.lastindex])
    }
    candidates += sorted(context_matches)
    bits = {
        value: guess_bits(value, ranks) for value in {value for *_, value in candidates}
    }
    return [
        (kind, start, end, bits[value])
        for kind, start, end, value in sorted(candidates, key=lambda span: span[1])
        if kind != CREDENTIAL_KIND or bits[value] >= min_bits
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = (
            pc.ascii_split_whitespace(batch["text"]).flatten().value_counts().flatten()
        )
        words = pc.utf8_lower(pc.ascii_trim(tokens, string.punctuation))
        is_word = pc.match_substring_regex(
            words, rf"^\pL{{{SHORTEST_WORD},{LONGEST_WORD}}}$"
        )
        yield pa.record_batch({"word": words, "uses": counts}).filter(is_word)
