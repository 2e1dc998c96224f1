"""Detect license statements in documents using conditional compression.

A candidate block is a span of a document with a high density of license terms. It is compressed
once with each template as a zstandard raw-content dictionary, and the templates are ranked by the
size reduction. Compression cannot distinguish "version 2" from "version 3", so each top-ranked
template is then aligned word by word and confirmed only if there are no significant differences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array
from pyspark.sql.pandas.types import from_arrow_type
from zstandard import ZstdCompressor

from hooplake.llm.compression import build_dictionary_compressor
from hooplake.llm.execution import cache_per_worker, text_bytes
from hooplake.llm.license_templates import TEMPLATES, Template

# Prefilter keywords: a text or block without any of these is skipped. For a template that contains
# none of them, its longest word is added to the prefilter.
CUES = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "public domain",
    "creative commons",
    "cc by",
    "cc 0",
    "gpl",
)
NEGATIONS = frozenset({"not", "no", "never", "neither", "nor", "cannot"})
# Words that change which license applies, or negate it. A changed number has the same effect.
DECISIVE = NEGATIONS | {
    "affero",
    "commercial",
    "except",
    "later",
    "lesser",
    "non",
    "noncommercial",
    "only",
    "without",
}

# Words that commonly precede a license name. The scope of a negation extends across them.
LEAD_INS = frozenset(
    "a an available be by conditions covered distributed governed licensed longer of provided "
    "published released subject terms the to under".split()
)
# Alternative spellings mapped to their canonical form.
SYNONYMS = {"v": "version", "noderivs": "noderivatives"}

_COMPOUND = r"(?i:share[ -]alike|non[ -]commercial|no[ -]deriv(?:ative)?s)\b"
_WORD = re.compile(rf"{_COMPOUND}|\d+(?:\.\d+)*|[^\W\d_]+(?:(?<=[nN])['’][tT]\b)?")
_SENTENCE_END = re.compile(r"[.;!?]|\n\s*\n")
_CODE_BYTES = 5
_WINNERS = 8
# A negation up to this many words before a finding applies regardless of the words in between.
_NEGATION_REACH = 3
# Anchors (long template words) at most _GAP words apart form a block, padded by _MARGIN words.
_ANCHOR_LETTERS, _GAP, _MARGIN = 5, 16, 8
# Long texts are processed in passages of about this many words to limit memory use.
PASSAGE_WORDS = 4_096


class Finding(NamedTuple):
    license: str
    form: str
    start: int
    end: int
    reduction: float
    similarity: float
    differences: list[str]
    confirmed: bool


_FINDING_TYPES = [
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.float64(),
    pa.float64(),
]
_FINDINGS = pa.list_(
    pa.struct(
        zip(Finding._fields, [*_FINDING_TYPES, pa.list_(pa.string()), pa.bool_()])
    )
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    least_similarity: float = 0.9,
    text_column: str = "text",
) -> DataFrame:
    """Scan each text in full and add its sorted, confirmed ``licenses`` and all ``findings``.

    A finding holds the template's ``license`` and ``form``, the ``start`` and ``end`` character
    offsets, the size ``reduction`` relative to compressing the template against itself, the
    word-level ``similarity``, and the exact ``differences``. It is ``confirmed`` if the similarity
    is at least ``least_similarity``, no decisive word differs, and it is not negated earlier in its
    sentence. Unconfirmed findings are near matches worth reviewing. Matching ignores case,
    punctuation and line breaks. Ties go to the earlier template. No shuffle is required.

    Null and empty texts have no findings. Duplicate rows get identical results. Existing
    ``licenses`` and ``findings`` columns are overwritten, and all other columns pass through.
    Empty input returns an empty DataFrame.
    """
    if not templates or any(
        len(_WORD.findall(template.text)) < 2 for template in templates
    ):
        raise ValueError(
            "give at least one template, and only such of two words or more"
        )
    template_tuples = [tuple(template) for template in templates]
    get_scanner = cache_per_worker(
        docs_df.sparkSession, LicenseScanner, template_tuples, least_similarity
    )

    @arrow_udf(from_arrow_type(_FINDINGS))
    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        has_cue = pc.match_substring_regex(
            texts, get_scanner().cue.pattern, ignore_case=True
        )
        for row in pc.indices_nonzero(has_cue).to_pylist():
            findings[row] = get_scanner().scan(
                texts[row].as_py().decode(errors="replace")
            )
        return pa.array(findings, _FINDINGS)

    confirmed_licenses = F.filter("findings", lambda finding: finding.confirmed)[
        "license"
    ]
    scanned_df = docs_df.withColumn("findings", scan_batch(text_bytes(text_column)))
    return scanned_df.withColumn(
        "licenses", sort_array(array_distinct(confirmed_licenses))
    )


def _normalise_word(word: str) -> str:
    word = word.lower().removesuffix(".0").replace("licenc", "licens")
    word = word.replace(" ", "").replace("-", "")
    return "not" if word.endswith(("n't", "n’t")) else SYNONYMS.get(word, word)


def _find_negation(matches: Sequence[re.Match], start: int) -> str | None:
    """Return the negation earlier in the sentence that applies to the word at ``start``, if any."""
    only_lead_ins = True
    for index in range(start - 1, -1, -1):
        match = matches[index]
        word = _normalise_word(matches[index][0])
        out_of_scope = not only_lead_ins and start - index > _NEGATION_REACH
        separator = match.string[match.end() : matches[index + 1].start()]
        if out_of_scope or _SENTENCE_END.search(separator):
            break
        if word in NEGATIONS:
            return word
        only_lead_ins &= word in LEAD_INS
    return None


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words as fixed-width hashes so that only repeated word sequences compress.

    Zero padding makes every block compressible, so even small savings are measurable.
    """
    codes = b"".join(
        xxhash.xxh3_64_digest(word.encode())[:_CODE_BYTES] for word in words if word
    )
    return codes + bytes(64 + len(codes) // 16)


def _build_compressor(words: Sequence[str]) -> ZstdCompressor:
    return build_dictionary_compressor(
        _encode_words(["start of text", *words]), 5, shortest_match=_CODE_BYTES + 1
    )


class _CompiledTemplate:
    """A tokenised template and a compressor that uses it as a dictionary."""

    def __init__(self, license: str, form: str, text: str):
        self.license, self.form = license, form
        self.words = [_normalise_word(word) for word in _WORD.findall(text)]
        self.compress = _build_compressor(self.words).compress
        encoded = _encode_words(self.words)
        self.own_saving = max(
            len(_build_compressor([]).compress(encoded)) - len(self.compress(encoded)),
            1,
        )


class LicenseScanner:
    """Scans individual texts for licenses. In a block, ``start`` and ``end`` are word offsets."""

    def __init__(
        self, templates: Sequence[tuple[str, str, str]], least_similarity: float
    ):
        self._least_similarity = least_similarity
        self._unprimed = _build_compressor([])
        self._wordings = [_CompiledTemplate(*template) for template in templates]
        self._longest = max(len(template.words) for template in self._wordings)
        cues, self._anchors = set(CUES), set()
        for words in (template.words for template in self._wordings):
            longest = max(words, key=len)
            self._anchors |= {
                longest,
                *(word for word in words if len(word) >= _ANCHOR_LETTERS),
            }
            if not any(cue in " ".join(words) for cue in CUES):
                cues.add(longest)
        self.cue = re.compile(
            "|".join(cue.replace(" ", "[^a-z0-9]*") for cue in sorted(cues))
        )

    def scan(self, text: str) -> list[Finding]:
        return [
            finding
            for passage in self._passages(text)
            for finding in self._scan_passage(*passage)
        ]

    def _passages(self, text: str) -> Iterator[tuple[list[re.Match], list[str]]]:
        """Yield regex matches and normalised words per passage, splitting only far from blocks."""
        matches, words, words_since_anchor = [], [], 0
        for match in _WORD.finditer(text):
            matches.append(match)
            words.append(word := _normalise_word(match[0]))
            words_since_anchor = 0 if word in self._anchors else words_since_anchor + 1
            if words_since_anchor >= 2 * _GAP and len(words) >= PASSAGE_WORDS:
                yield matches[:-_GAP], words[:-_GAP]
                matches = matches[-_GAP:]
                words = words[-_GAP:]
                words_since_anchor = _GAP
        yield matches, words

    def _scan_passage(self, matches: list[re.Match], words: list[str]) -> list[Finding]:
        findings = []
        for offset, start_limit, block_end in self._blocks(words):
            block = words[offset:block_end]
            while self.cue.search(" ".join(block)) and (best := self._best(block)):
                block[best.start : best.end] = blanks = [""] * (best.end - best.start)
                if offset + best.start < start_limit:
                    words[offset + best.start : offset + best.end] = blanks
                    first = matches[offset + best.start]
                    last = matches[offset + best.end - 1]
                    if negation := _find_negation(matches, offset + best.start):
                        differences = [f"-> {negation}", *best.differences]
                        best = best._replace(differences=differences, confirmed=False)
                    findings.append(best._replace(start=first.start(), end=last.end()))
        return sorted(findings, key=lambda finding: finding.start)

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield each block's start, the offset before which findings must start, and its end."""
        anchors = [index for index, word in enumerate(words) if word in self._anchors]
        gaps = [(a, b) for a, b in pairwise(anchors) if b - a > _GAP]
        firsts = anchors[:1] + [b for _, b in gaps]
        lasts = [a for a, _ in gaps] + anchors[-1:]
        step = 2 * self._longest
        for first, last in zip(firsts, lasts):
            end = last + 1 + _MARGIN
            for start in range(max(first - _MARGIN, 0), end, step):
                yield start, start + step, min(start + 2 * step, end)

    def _best(self, block: list[str]) -> Finding | None:
        """Align the templates that compress the block best and return the top-scoring finding."""
        encoded = _encode_words(block)
        baseline_size = len(self._unprimed.compress(encoded))
        savings = [
            baseline_size - len(template.compress(encoded))
            for template in self._wordings
        ]
        reductions = [
            saving / template.own_saving
            for saving, template in zip(savings, self._wordings)
        ]
        ranked = sorted(
            range(len(savings)), key=lambda i: -abs(savings[i]) * reductions[i]
        )
        top_indices = [i for i in ranked[:_WINNERS] if reductions[i] >= 0.25]
        findings = [
            self._align(self._wordings[i], block, reductions[i]) for i in top_indices
        ]
        return max(
            (finding for finding in findings if finding and finding.similarity >= 0.7),
            key=lambda finding: (finding.end - finding.start)
            * (4 * finding.similarity - 3),
            default=None,
        )

    def _align(
        self, template: _CompiledTemplate, block: list[str], reduction: float
    ) -> Finding | None:
        expected = template.words
        runs = SequenceMatcher(
            None, expected, block, autojunk=False
        ).get_matching_blocks()[:-1]
        if not runs:
            return None
        # Trim short, isolated matches at either end; they belong to the surrounding text.
        while len(runs) > 1 and _count_inserted_words(*runs[:2]) > 2 * runs[0].size:
            del runs[0]
        while len(runs) > 1 and _count_inserted_words(*runs[-2:]) > 2 * runs[-1].size:
            del runs[-1]
        start, end = runs[0].b, runs[-1].b + runs[-1].size

        changes = [(expected[: runs[0].a], [])]
        for run, next_run in pairwise(runs):
            old, new = run.a + run.size, run.b + run.size
            changes.append((expected[old : next_run.a], block[new : next_run.b]))
        unmatched_suffix = expected[runs[-1].a + runs[-1].size :]
        changes.append((unmatched_suffix, block[end : end + len(unmatched_suffix)]))
        changes = [(old, new) for old, new in changes if old or new]

        similarity = 1 - sum(max(map(len, change)) for change in changes) / len(
            expected
        )
        has_decisive_change = any(
            DECISIVE.intersection(old + new) or any(word[0].isdigit() for word in old)
            for old, new in changes
        )
        differences = [
            f"{' '.join(old)} -> {' '.join(new)}".strip() for old, new in changes
        ]
        confirmed = similarity >= self._least_similarity and not has_decisive_change
        return Finding(
            template.license,
            template.form,
            start,
            end,
            reduction,
            similarity,
            differences,
            confirmed,
        )


def _count_inserted_words(run: Match, next_run: Match) -> int:
    """Return how many more words the block has than the template between two matching runs."""
    return (next_run.b - run.b) - (next_run.a - run.a)
