"""Secret scans with a trigram index over each block of texts.

A regular expression is turned into a Boolean query of the trigrams that every match
must hold. Postings (one bit per text and trigram) are intersected to find candidate
texts, and only those are searched with the expression itself. Expressions without
mandatory trigrams search all texts.
"""

from __future__ import annotations

import re
from re import _constants as codes
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts
from starmart.llm.words import text_slices

# kind, expression, least length of the match, least length of the group "value"
RULES = [
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", 0, 12),
    ("access", r"AKIA[A-Z0-9]+", 18, 0),
    ("hex", r"[0-9a-f]+", 16, 0),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 0, 0),
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0),
    ("google", r"AIza[A-Za-z0-9_-]{35}", 0, 0),
    # Only at the start of a run: a search from each of its characters would take time with its square.
    ("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
]
BASE = ("assign", "access", "hex")
SPANS = "array<struct<kind: string, start: int, stop: int>>"


def _exact(items) -> set[str] | None:
    """The few strings a parsed sequence can match, or None when there are too many."""
    found = {""}
    for op, value in items:
        if op is codes.LITERAL:
            options = {chr(value)}
        elif op is codes.IN and all(o is codes.LITERAL for o, _ in value) and len(value) <= 8:
            options = {chr(v) for _, v in value}
        elif op is codes.SUBPATTERN:
            options = _exact(value[3])
        elif op is codes.BRANCH:
            parts = [_exact(branch) for branch in value[1]]
            options = None if None in parts else set().union(*parts)
        elif op is codes.MAX_REPEAT and value[1] is not codes.MAXREPEAT and value[1] <= 2:
            once = _exact(value[2])
            options = None if once is None else {s * n for s in once for n in range(value[0], value[1] + 1)}
        else:
            options = None
        if options is None or len(found) * len(options) > 64:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(expression: str) -> list[list[set[str]]]:
    """Mandatory trigrams: an AND of ORs of trigram sets, lower case; [] means no demand.

    Every match holds, for each entry of the list, all trigrams of one of its sets.
    """
    demands: list[list[set[str]]] = []

    def close(run) -> None:
        options = _exact(run)
        if options and all(len(s) >= 3 for s in options):
            demands.append([{s[i:i + 3].lower() for i in range(len(s) - 2)} for s in sorted(options)])

    def walk(items) -> None:
        run: list = []
        for item in items:
            if _exact([*run, item]) is not None:
                run.append(item)
                continue
            close(run)
            run = []
            op, value = item
            if op is codes.SUBPATTERN:
                walk(value[3])
            elif op in (codes.MAX_REPEAT, codes.MIN_REPEAT) and value[0] > 0:
                walk(value[2])
            elif _exact([item]) is not None:
                run = [item]
        close(run)

    walk(parser.parse(expression))
    return demands


class SecretScanner:
    """Finds the spans of all rules in blocks of texts."""

    def __init__(self, rules=tuple(RULES)):
        self.rules = [(kind, re.compile(expression), length, value, trigram_query(expression))
                      for kind, expression, length, value in rules]
        self.order = {rule[0]: i for i, rule in enumerate(self.rules)}
        self.trigrams = sorted({t for rule in self.rules for any_of in rule[4] for s in any_of for t in s})

    def postings(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Which texts of the block hold each trigram that some rule demands."""
        lower = pc.ascii_lower(texts)
        return {t: pc.match_substring(lower, t).to_numpy(zero_copy_only=False) for t in self.trigrams}

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """(kind, start, stop) of each text by start, then rule order; offsets in characters."""
        index = self.postings(texts)
        found: list[list] = [[] for _ in range(len(texts))]
        for kind, pattern, length, value, query in self.rules:
            able = np.ones(len(texts), bool)
            for any_of in query:
                able &= np.any([np.all([index[t] for t in all_of], axis=0) for all_of in any_of], axis=0)
            if not query:
                # The runs a rule accepts are at least ``length`` long: RE2 finds texts with one in linear time.
                able = pc.match_substring_regex(texts, f"{pattern.pattern[:-1]}{{{length},}}").to_numpy(
                    zero_copy_only=False) if length and re.fullmatch(r"\[[^]]*\]\+", pattern.pattern) else able
            for i in np.flatnonzero(able):
                text = texts[i].as_py()
                for match in self._matches(pattern, text, length):
                    if match.end() - match.start() >= length and (not value or len(match["value"]) >= value):
                        found[i].append((kind, match.start(), match.end()))
        for spans in found:
            spans.sort(key=lambda s: (s[1], self.order[s[0]]))
        return found

    @staticmethod
    def _matches(pattern: re.Pattern, text: str, length: int):
        if length and re.fullmatch(r"\[[^]]*\]\+", pattern.pattern):
            # A greedy run of one character class is the same match with its length demanded.
            pattern = re.compile(f"{pattern.pattern[:-1]}{{{length},}}")
        return pattern.finditer(text)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", rules=tuple(RULES)) -> DataFrame:
    """All rows of ``docs`` with the spans of secrets in each whole text.

    Spans are (kind, start, stop) in characters, ordered by start and then rule. Null
    and empty texts have none. A column already named ``into`` is replaced.
    """
    scanner = []

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        if not scanner:
            scanner.append(SecretScanner(rules))
        found = [[{"kind": k, "start": a, "stop": b} for k, a, b in spans]
                 for _, part in text_slices(texts, 1 << 20) for spans in scanner[0].spans(part)]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))

    return docs.withColumn(into, scan(F.col(text)))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; all rows stay.

    Overlapping spans are replaced once. ``n_chars``, if there, follows the new text;
    a null text stays null.
    """
    scanner = []

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        if not scanner:
            scanner.append(SecretScanner())
        clean: list = []
        for _, part in text_slices(texts, 1 << 20):
            for i, spans in enumerate(scanner[0].spans(part)):
                text, pieces, at = part[i].as_py(), [], 0
                for _, start, stop in spans:
                    if start >= at:
                        pieces += [text[at:start], mark]
                    at = max(at, stop)
                clean.append("".join([*pieces, text[at:]]))
        return pc.if_else(pc.is_valid(texts), pa.array(clean, pa.string()), pa.scalar(None, pa.string()))

    changed = docs.withColumn("text", redact("text"))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def run_secret_scan(spark: SparkSession, location: str) -> DataFrame:
    """Secrets found in every document, with a digest of the basic kinds' spans."""
    found = find_secrets(read_texts(spark, location, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    base = F.filter("secrets", lambda s: s.kind.isin(*BASE))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
