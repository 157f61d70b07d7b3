"""PII detection: match candidate spans with regexes, validate them, and adjust their scores using context words."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wearline.llm import checksums
from wearline.llm.execution import map_texts

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, 0.25
# Words that suggest a number or address is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release isbn sku serial invoice order tracking commit checksum".split()
)

_FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double, is_base: boolean>>"
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")


class Finding(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    is_base: bool


@dataclass(frozen=True)
class Recogniser:
    """A regex-based detector for one format of a PII ``kind``.

    Leftmost, non-overlapping matches of ``pattern`` that pass the ``confirm`` validator get an initial ``score``. A
    nearby ``context`` word adds ``SUPPORT``, and a nearby negative context word subtracts ``DOUBT``. ``trigger`` is a
    cheap subpattern used to prefilter texts. Base findings are reported regardless of their score.
    """

    kind: str
    pattern: str
    trigger: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    is_base: bool = False

    def find(self, text: str) -> Iterator[Finding]:
        """Yield a scored finding for each validated match in the text."""
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                start, end = match.span()
                context_text = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                nearby_words = set(_CONTEXT_WORD.findall(context_text.lower()))
                score = self.score + SUPPORT * bool(
                    nearby_words.intersection(self.context.split())
                )
                score -= DOUBT * bool(nearby_words & NEGATIVE_CONTEXT_WORDS)
                yield Finding(
                    self.kind,
                    start,
                    end,
                    round(min(max(score, 0.0), 1.0), 2),
                    self.is_base,
                )


_CARD_WORDS = (
    "card credit debit visa mastercard amex cvv payment karte kreditkarte carte tarjeta"
)
_PHONE_WORDS = (
    "phone telephone tel call mobile cell fax telefon handy téléphone teléfono móvil"
)
_IP_WORDS = "ip ipv address host server client login"

# Lookbehinds and possessive quantifiers keep every search linear in the length of the text.
RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger=r"@",
        confirm=bool,
        score=0.85,
        context="email mail contact write from courriel correo",
        is_base=True,
    ),
    Recogniser(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=r"\.[0-9]+\.[0-9]",
        confirm=checksums.is_ipv4,
        score=0.6,
        context=_IP_WORDS,
        is_base=True,
    ),
    Recogniser(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        trigger=r"[0-9](?:[ -]?[0-9]){13}",
        confirm=checksums.is_card_number,
        score=0.65,
        context=_CARD_WORDS,
        is_base=True,
    ),
    Recogniser(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        confirm=checksums.is_phone_number,
        score=0.65,
        context=_PHONE_WORDS,
        is_base=True,
    ),
    Recogniser(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})\b",
        trigger=r"[A-Z]{2}[0-9]{2}",
        confirm=checksums.is_iban,
        score=0.85,
        context="iban account bank transfer konto compte cuenta",
    ),
    Recogniser(
        kind="card",
        pattern=r"\b(?:[2-6][0-9]{3}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[2-6][0-9]{14,15}|4[0-9]{12})\b",
        trigger=r"[0-9](?:[ .-]?[0-9]){12}",
        confirm=partial(checksums.is_card_number, min_digits=13),
        score=0.5,
        context=_CARD_WORDS,
    ),
    Recogniser(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger=r"-[0-9]{2}-[0-9]{4}",
        confirm=checksums.is_social_security_number,
        score=0.5,
        context="ssn social security taxpayer",
    ),
    Recogniser(
        kind="routing",
        pattern=r"\b[0-9]{9}\b",
        trigger=r"\b[0-9]{9}\b",
        confirm=checksums.is_routing_number,
        score=0.2,
        context="routing aba transit wire",
    ),
    Recogniser(
        kind="phone",
        pattern=r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        trigger=r"[0-9]{3}[.-][0-9]{4}",
        confirm=checksums.is_phone_number,
        score=0.5,
        context=_PHONE_WORDS,
    ),
    Recogniser(
        kind="phone",
        pattern=r"(?<![\w+])[0-9](?:[ ./-]?[0-9])++",
        trigger=r"[0-9](?:[ ./-]?[0-9]){9}",
        confirm=checksums.is_phone_number,
        score=0.2,
        context=_PHONE_WORDS,
    ),
    Recogniser(
        kind="ip",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        trigger=r":[0-9A-Fa-f]{0,4}:",
        confirm=checksums.is_ipv6,
        score=0.6,
        context=_IP_WORDS,
    ),
    Recogniser(
        kind="secret",
        pattern=r"\b(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})\b",
        trigger=r"AKIA|gh[pousr]_",
        confirm=bool,
        score=0.8,
        context="key token secret",
    ),
    Recogniser(
        kind="secret",
        pattern=r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+",
        trigger=r"[0-9][A-Za-z0-9_+/-]{9}|[A-Za-z0-9_+/-]{9}[0-9]",
        confirm=checksums.looks_random,
        score=0.25,
        context="key apikey token secret password passwd bearer credential",
    ),
)


def _resolve_overlaps(findings: list[Finding], min_score: float) -> list[Finding]:
    """Keep all base findings, greedily add non-overlapping ones by descending score, and sort by start offset."""
    is_covered = np.zeros(max((finding.end for finding in findings), default=0), bool)
    selected = []
    for finding in sorted(
        findings, key=lambda finding: -2 if finding.is_base else -finding.score
    ):
        if finding.is_base or (
            finding.score >= min_score
            and not is_covered[finding.start : finding.end].any()
        ):
            is_covered[finding.start : finding.end] = True
            selected.append(finding)
    return sorted(selected, key=lambda finding: finding.start)


def _find_in_batch(
    recognisers: Sequence[Recogniser], min_score: float, texts: pa.Array
) -> pa.Array:
    any_trigger = "|".join(recogniser.trigger for recogniser in recognisers)
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, any_trigger))
    candidates = texts.take(row_indices)
    findings = [[] for _ in range(len(texts))]
    for recogniser in recognisers:
        is_triggered = pc.match_substring_regex(candidates, recogniser.trigger)
        for row_index, text in zip(
            row_indices.filter(is_triggered).tolist(),
            candidates.filter(is_triggered).tolist(),
            strict=True,
        ):
            findings[row_index] += recogniser.find(text)
    fields = zip(
        Finding._fields,
        (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()),
        strict=True,
    )
    return pa.array(
        [
            row_findings and _resolve_overlaps(row_findings, min_score)
            for row_findings in findings
        ],
        pa.list_(pa.struct(fields)),
    )


def find_personal_data(
    docs_df: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``findings`` array with one ``Finding`` per PII span. The array is empty for null text.

    Email addresses, IPv4 addresses, card numbers and international phone numbers are base findings, which may overlap
    each other. Other findings must reach ``min_score`` and must not overlap a selected finding. Findings are sorted by
    start offset, then by recogniser order.
    """
    return docs_df.withColumn(
        "findings",
        map_texts(
            docs_df.sparkSession,
            partial(_find_in_batch, recognisers, min_score),
            _FINDINGS_TYPE,
        ),
    )


def _redact_text(text: str, findings: list[dict]) -> str:
    segments, cursor = [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            segments += [
                text[cursor : finding["start"]],
                f"<{finding['kind'].upper()}>",
            ]
        cursor = max(cursor, finding["end"])
    return "".join(segments) + text[cursor:]


def _redact_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
    return pa.array(
        map(_redact_text, texts.to_pylist(), findings.to_pylist()), pa.string()
    )


def redact(findings_df: DataFrame) -> DataFrame:
    """Replace the ``findings`` in ``text`` with tags such as ``<EMAIL>``. Overlapping findings share the first tag."""
    redacted_text = map_texts(
        findings_df.sparkSession, _redact_batch, "string", "findings"
    )
    return findings_df.withColumn("text", when(col("text").isNotNull(), redacted_text))
