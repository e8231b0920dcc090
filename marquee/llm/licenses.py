"""Licence detection by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the identifiers of known licence sentences.
Ordered rules then map identifier sequences to licence names. Every step is a single pass, so runtime is linear in text
length. Only texts containing a cue word are sent from the JVM to Python, and no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, exists, lower, when

from marquee.llm import license_rules as known
from marquee.llm.frames import with_computed_columns, sanitize_text

# Sentence-ending punctuation (except the dot in "v. 2.0"), or a blank text or comment line.
_SENTENCE_END = re.compile(r"[.!?](?<!\b[vV].)(?:\s|$)|\n[\t\r #*/;-]*\n")
_TAG_LINE = re.compile(r"(?i)licen[cs]e(?:-identifier)?[ \t]*:([^\n]*)")
# Clause boundaries. Headers often lack punctuation, so a capitalised verb may be the only sign that a notice starts.
_CLAUSE_START = re.compile(r"[,;|]|(?=Licen[cs]ed|Released|Distributed)")
_IGNORED = re.compile(
    r"https?://\S*|(?<=gpl)v?(?=\d)|\bv(?=\d)|(?<!\d)\.|\.(?!\d)|[^\w.,]|_"
)
_WORDED = re.compile(r"[^\W\d_]{2}")
_CUE = re.compile("|".join(known.CUE_WORDS))

_SPACE = " (?:, )?"
_PHRASES = (
    known.LICENSE_SENTENCES
    | known.LICENSE_NAMES
    | known.NOTICE_WORDS
    | {"word": r"\S+"}
)
_PHRASE = re.compile(
    "|".join(rf"(?P<{kind}>{regex})(?!\S)" for kind, regex in _PHRASES.items()).replace(
        " ", _SPACE
    )
)
_BEFORE_PREDICATE = ("copula", "joint", "denial")
_IN_NAMES = {*known.LICENSE_NAMES, "version", "or_later", "filler", "joint"}

# Allow for titles, addresses and remarks between the opening sentences of a long licence text.
_OPENING_GAP = 12


class Identifier(NamedTuple):
    """A matched pattern's name, with the index of the matching sentence and the licence version, if any."""

    name: str
    sentence: int
    version: str = ""


def _normalize_sentence(sentence: str) -> str:
    text = re.sub(
        r"(?<=\d)\+",
        " later ",
        _CLAUSE_START.sub(" , ", sentence).lower().replace("licenc", "licens"),
    )
    return " ".join(_IGNORED.sub(" ", text).split())


def _parse_version(text: str) -> str:
    major, minor = re.search(r"(\d)(\.\d)?", text).groups(".0")
    return f"-{major}{minor}"


def _extract_named_licenses(
    tokens: Sequence[tuple[str, str]], sentence_idx: int
) -> list[Identifier]:
    """Extract the licences named in a notice. A version applies to the preceding name, or else to the first name."""
    licenses, leading_version = [], ""
    for kind, text in tokens:
        if kind in known.LICENSE_NAMES or (kind == "or_later" and licenses):
            licenses.append(
                Identifier(kind, sentence_idx, "" if licenses else leading_version)
            )
        elif kind == "version" and not licenses:
            leading_version = leading_version or _parse_version(text)
        elif kind == "version" and not licenses[-1].version:
            licenses[-1] = licenses[-1]._replace(version=_parse_version(text))
    versioned_names = {identifier.name for identifier in licenses if identifier.version}
    return [
        identifier
        for identifier in licenses
        if identifier.version or identifier.name not in versioned_names
    ]


def _parse_sentence(sentence: str, sentence_idx: int) -> Iterator[Identifier]:
    """Yield identifiers for the known licence sentences and notices in a normalised sentence.

    A notice's verb must be the predicate: "Licensed under ..." or "It is licensed under ...", but not "Code licensed
    under ...". A negated or hypothetical clause yields the identifier ``denial``.
    """
    tokens = [(match.lastgroup, match.group()) for match in _PHRASE.finditer(sentence)]
    pos, prev_kind, in_grant, negated, at_clause_start = 0, "joint", False, False, False
    while pos < len(tokens):
        (kind, text), pos = tokens[pos], pos + 1
        # A clause with no subject or copula inherits the previous clause's state: "is not, ever, licensed under".
        if at_clause_start and kind not in ("joint", "granted", "governed", "under"):
            in_grant = negated = at_clause_start = False
        in_grant |= kind in ("tag", "grants") or (
            kind in ("granted", "governed") and prev_kind in _BEFORE_PREDICATE
        )
        if in_grant and kind in ("tag", "under", "governed"):
            end = next(
                (i for i in range(pos, len(tokens)) if tokens[i][0] not in _IN_NAMES),
                len(tokens),
            )
            licenses = _extract_named_licenses(tokens[pos:end], sentence_idx)
            yield from (
                [Identifier("denial", sentence_idx)]
                if licenses and negated and kind != "tag"
                else licenses
            )
            pos, kind, in_grant = end, tokens[end - 1][0], False
        elif kind == "public_domain":
            if prev_kind in ("copula", "granted") or (
                in_grant and not text.startswith("in ")
            ):
                yield Identifier("denial" if negated else kind, sentence_idx)
        elif kind in known.LICENSE_SENTENCES:
            yield Identifier(
                kind, sentence_idx, _parse_version(text) if kind == "dated" else ""
            )
        negated = (negated or kind == "denial") and text != "but"
        at_clause_start |= kind == "joint"
        prev_kind = prev_kind if kind == "adverb" else kind


def extract_identifiers(text: str) -> list[Identifier]:
    """Return the sentence identifiers found in a text, in order of appearance."""
    sentences = filter(
        _WORDED.search,
        _SENTENCE_END.split(_TAG_LINE.sub(" license identifier \\1\n\n", text)),
    )
    candidates = (
        (i, sentence)
        for i, sentence in enumerate(sentences)
        if _CUE.search(sentence.lower())
    )
    return [
        identifier
        for i, sentence in candidates
        for identifier in _parse_sentence(_normalize_sentence(sentence), i)
    ]


def match_rules(
    identifiers: Sequence[Identifier], rules: Sequence[known.Rule], max_gap: int
) -> tuple[list[tuple[str, str]], list[str]]:
    """Apply the rules and return the matched (licence, category) pairs and the names of unmatched identifiers."""

    def find_rule_at(start: int) -> known.Rule | None:
        for rule in rules:
            span = (
                identifiers[start : start + len(rule.sentences)]
                if rule.sentences[0] == identifiers[start].name
                else ()
            )
            allowed_gap = _OPENING_GAP if rule.endings else max_gap
            if tuple(identifier.name for identifier in span) == rule.sentences:
                if all(
                    curr.sentence - prev.sentence <= allowed_gap + 1
                    for prev, curr in pairwise(span)
                ):
                    return rule
        return None

    licenses, unmatched, pos = [], [], 0
    while pos < len(identifiers):
        rule = find_rule_at(pos)
        if rule is None:
            unmatched.append(identifiers[pos].name)
            pos += 1
            continue
        licenses.append((rule.license.format(identifiers[pos].version), rule.category))
        pos += len(rule.sentences)
        if rule.endings:
            # Search for endings only up to the next long licence text. A truncated text consumes just its opening.
            openings = (
                i
                for i in range(pos, len(identifiers))
                if (next_rule := find_rule_at(i)) and next_rule.endings
            )
            search_range = range(pos, next(openings, len(identifiers)))
            for ending in rule.endings:
                pos = next(
                    (
                        i + 1
                        for i in search_range
                        if i >= pos and identifiers[i].name == ending
                    ),
                    pos,
                )
    return licenses, unmatched


def _classify_text(
    text: str, rules: Sequence[known.Rule], max_gap: int
) -> tuple[list[str], str, list[str]]:
    matched, unmatched = (
        match_rules(extract_identifiers(text), rules, max_gap) if text else ([], [])
    )
    licenses = {
        name: category for name, category in matched if name != known.RESERVED
    } or dict(matched)
    unmatched = [
        name
        for name in dict.fromkeys(unmatched)
        if name not in known.GENERIC_IDENTIFIERS
    ]
    category = max(
        licenses.values(),
        key=known.CATEGORIES.index,
        default="unknown" if unmatched else "none",
    )
    return list(licenses), category, unmatched


def scan_licenses(
    docs: DataFrame, rules: Sequence[known.Rule] = known.RULES, max_gap: int = 2
) -> DataFrame:
    """Detect licences in each full ``text``, regardless of length, and add or replace three result columns.

    ``licenses`` lists the distinct licences in order of appearance. A full licence text yields only its own licence,
    not those it mentions. "All rights reserved" is listed only when no licence is granted, because many open licences
    start with it. ``license_category`` is the most restrictive category found. ``unmatched_sentences`` lists known
    sentences that did not complete a rule, as in a truncated or reordered licence; if nothing else is found, the
    category is ``unknown``. Up to ``max_gap`` other sentences may separate consecutive sentences of a rule. Bare
    mentions and negated notices do not count as grants.

    Null and empty texts get empty lists and the category ``none``. Rows are classified independently, including
    duplicates. Empty input returns no rows.
    """
    has_cue = exists(
        array(lower(sanitize_text())),
        lambda text: reduce(or_, map(text.contains, known.CUE_WORDS)),
    )

    def classify_batch(texts: pa.Array) -> tuple:
        return tuple(
            zip(*(_classify_text(text, rules, max_gap) for text in texts.to_pylist()))
        )

    schema = "licenses array<string>, license_category string, unmatched_sentences array<string>"
    return with_computed_columns(
        docs, when(has_cue, sanitize_text()), classify_batch, schema
    )
