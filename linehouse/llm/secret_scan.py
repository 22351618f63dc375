"""Detect credentials in text using three regex patterns and a compression-based novelty score.

Identifiers consist of words that occur nearby or in other code, so they compress well once the compressor has
seen those words. A generated key costs about one byte per character regardless of context. Each string that
follows a sensitive keyword is therefore appended to its context and compressed with zstandard, using a
dictionary of identifiers. It is reported if it adds as many bytes as a random string over its alphabet would.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
)

from linehouse.llm.texts import make_text_udf

# Maps each kind to (regex, minimum secret length). The last capture group is the secret itself.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL = "novel"

# Keywords and known token prefixes that indicate a credential follows.
_SENSITIVE_KEYWORD_PATTERN = r"(?i)key|secret|token|passw|passphrase|pwd|credential|auth|bearer|signature|session|cookie|ghp_|xox[abp]-"
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_~!@#$%^&*-]+=*")
# A run of 26 or more uppercase letters may be a 128-bit base32 key that happens to have no digits.
_PLAIN_WORD = re.compile(r"[A-Z]?[a-z]*|[A-Z]{1,25}")
# The end of a line whose value follows on the next line, as in YAML, an open bracket or a PEM header.
_LINE_CONTINUATION = re.compile(r"""[-:=|>(\[\\] *\r?\n[ \t]*["']?""")
# Separators within one credential: the dots in a JWT, or the literal or escaped newlines in a wrapped key.
_FRAGMENT_SEPARATOR = re.compile(r"[.:\\]|\r?\n[ \t]*")
# A long run of letters with digits in several places, which is common in keys but rare in identifiers.
_KEY_LIKE = re.compile(
    r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{12})[A-Za-z+/]*[0-9]+[A-Za-z+/]+[0-9][A-Za-z0-9+/]*"
)
# Key alphabets smaller than base64, in ascending order of size. Hex may be hyphenated, as in a UUID.
_ALPHABETS = {
    16: re.compile(r"[0-9a-f-]+|[0-9A-F-]+"),
    32: re.compile(r"(?:[2-7a-z]+|[2-7A-Z]+)=*"),
    36: re.compile(r"[0-9a-z]+|[0-9A-Z]+"),
}
_NON_IDENTIFIER = re.compile(r"[0-9]-?(?:[A-Z]|[a-z][a-z-]*[0-9])|[A-Z]{26}")

# Words commonly used in source code identifiers.
_IDENTIFIER_WORDS = """
    access account address application authentication authorization bucket buffer cache callback certificate
    change client config configuration connection content context create credentials current database default
    delete development directory encryption endpoint environment error example factory file from generate handler
    header here identifier index instance length load local manager message method name number object options
    parameter password path placeholder private production provider public read refresh replace request resource
    response result secret server service session settings signature storage store string test token update user
    value variable with write your
""".split()

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, novelty double>>"


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for compression-based secret detection.

    A candidate has at least ``min_length`` characters and is not a plain word. It must overlap the ``reach`` characters
    after a sensitive keyword on the same line, start the next line after a line continuation within that range, or
    continue another candidate, as JWT segments and private key lines do. It is reported if it adds at least
    ``min_bytes_per_character`` to the compressed size of the ``context`` characters on each side of it.
    That threshold applies to base64, and is scaled down by bits per character for hex, base32 and base36.
    """

    min_length: int = 12
    reach: int = 32
    context: int = 512
    min_bytes_per_character: float = 0.75


def find_common_identifiers(docs: DataFrame, count: int = 4096) -> list[str]:
    """Return the top ``count`` snake_case and camelCase identifiers by document frequency.

    Identifiers must have 2 to 6 parts of 2 to 16 letters each, which keeps frequently leaked keys out of the
    compression dictionary.
    """
    pattern = r"\b[A-Za-z][a-z]{1,15}+(?:_[a-z]{2,16}+|[A-Z][a-z]{2,15}+){1,5}+\b"
    candidate_docs = docs.filter(
        col("text").contains("_") | col("text").rlike("[A-Z](?<=[a-z].)")
    )
    identifiers = candidate_docs.select(
        explode(array_distinct(regexp_extract_all("text", lit(pattern), 0))).alias(
            "name"
        )
    )
    return [
        row.name
        for row in identifiers.groupBy("name")
        .count()
        .orderBy(desc("count"), "name")
        .limit(count)
        .collect()
    ]


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    novelty: NoveltyConfig = NoveltyConfig(),
) -> DataFrame:
    """Add ``secrets``, an array of detected spans ordered by start offset, or empty if there are none.

    Each span has a ``kind``, zero-based ``start`` and exclusive ``end`` offsets in code points, and the secret's
    ``novelty`` in compressed bytes per character. Matches of ``PATTERNS`` are always reported in full.
    The kind ``novel`` marks incompressible strings not covered by those matches. ``identifiers`` extends the
    built-in compression dictionary.
    """
    case_variants = [
        convert_case(word)
        for convert_case in (str.upper, str.title, str.lower)
        for word in _IDENTIFIER_WORDS
    ]
    dictionary = "_".join([*case_variants, *reversed(identifiers)]).encode()
    return docs.withColumn(
        "secrets",
        make_text_udf(partial(_scan, dictionary, novelty), _SPANS_SCHEMA)("text"),
    )


class _Scanner:
    def __init__(self, dictionary: bytes, settings: NoveltyConfig):
        compression_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            level=15, dict_data=compression_dict, write_content_size=False
        ).compress
        self._settings = settings

    def spans(self, text: str) -> list[tuple[str, int, int, float]]:
        findings, covered = [], bytearray(len(text))
        for kind, (pattern, min_length) in PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    findings.append(
                        (
                            kind,
                            *match.span(),
                            self._novelty(text, *match.span(match.lastindex)),
                        )
                    )
                    covered[match.start() : match.end()] = b"\1" * len(match[0])
        for start, end in self._candidates(text):
            if 0 in covered[start:end]:
                novelty = self._novelty(text, start, end)
                if (
                    novelty
                    >= self._settings.min_bytes_per_character
                    * _relative_alphabet_entropy(text[start:end])
                ):
                    findings.append((NOVEL, start, end, novelty))
        return sorted(findings, key=lambda span: span[1])

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        sensitive_mask = self._sensitive_places(text)
        for match in _CANDIDATE.finditer(text):
            start, end = match.span()
            if (
                end - start >= self._settings.min_length
                and 1 in sensitive_mask[start:end]
            ):
                if not _PLAIN_WORD.fullmatch(match[0].strip("+/_~!@#$%^&*=-")):
                    yield start, end
                    if separator := _FRAGMENT_SEPARATOR.match(text, end):
                        sensitive_mask[separator.end()] = 1

    def _sensitive_places(self, text: str) -> bytearray:
        """Return a mask of the positions in range of a sensitive keyword, with an extra entry for the end of the text."""
        sensitive_mask = bytearray(len(text) + 1)
        for keyword in re.finditer(_SENSITIVE_KEYWORD_PATTERN, text, re.ASCII):
            window_length = len(
                text[keyword.end() : keyword.end() + self._settings.reach]
                .partition("\n")[0]
                .rstrip()
            )
            sensitive_mask[keyword.end() : keyword.end() + window_length] = (
                b"\1" * window_length
            )
            if continuation := _LINE_CONTINUATION.match(
                text, keyword.end() + window_length - 1
            ):
                sensitive_mask[continuation.end()] = 1
        return sensitive_mask

    def _novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that the candidate adds to its context.

        Other occurrences are removed from the context, or a repeated key would go undetected. Other key-like strings
        are removed too, because the compressor would learn their alphabet from a file full of keys and score each too low.
        """
        candidate = text[start:end]
        width = self._settings.context
        before = text[max(start - width - len(candidate), 0) : start]
        after = text[end : end + width + len(candidate)]
        surrounding_text = (
            after.replace(candidate, "")[:width]
            + before.replace(candidate, "")[-width:]
        )
        context = _KEY_LIKE.sub("", surrounding_text).encode()
        return (
            len(self._compress(context + candidate.encode()))
            - len(self._compress(context))
        ) / len(candidate)


def _relative_alphabet_entropy(candidate: str) -> float:
    """Return the entropy of a random string over the candidate's alphabet, relative to base64.

    Numbers, dates and lowercase identifiers containing a single number are not treated as smaller-alphabet keys.
    """
    if _NON_IDENTIFIER.search(candidate):
        for size, alphabet in _ALPHABETS.items():
            if alphabet.fullmatch(candidate):
                return math.log(size, 64) * (1 - candidate.count("-") / len(candidate))
    return 1.0


def _scan(dictionary: bytes, settings: NoveltyConfig, texts: pa.Array) -> pa.Array:
    """Scan a batch, decoding only texts that match a pattern or sensitive keyword, as no others can have a span."""
    prefilter = "|".join(
        f"(?:{pattern})"
        for pattern in [
            _SENSITIVE_KEYWORD_PATTERN,
            *(pattern for pattern, _ in PATTERNS.values()),
        ]
    )
    scanner = _Scanner(dictionary, settings)
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
        spans[row] = scanner.spans(texts[row].as_py())
    return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))
