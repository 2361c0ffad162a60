"""Personal-data spans by weak supervision.

Every whole text is scanned once for candidate spans. Three labelers vote on
each candidate: a format labeler (strict pattern and check digits), a
gazetteer labeler (known mail domains, issuer digits, key prefixes) and a
context labeler (cue words just before the span). Expectation-maximisation
over the counted vote patterns estimates how reliable each labeler is, and
the resulting posteriors train a logistic span classifier on the shape of a
span. Well-formed mail addresses, IP addresses, payment cards and phone
numbers are always kept; the classifier decides on the looser candidates.

Only counts per vote pattern and shape reach the driver; there are at most a
few thousand different ones, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import documents, map_texts, saved

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "contact", "number")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match cannot begin inside a run of digits, so the look-behind only saves
# time on very long runs.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGIT = re.compile("[0-9]")
KEY_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-"
KEY_REST = re.compile("[A-Za-z0-9_-]+")
SPOKEN_DOT = re.compile(r"\(dot\)|\[dot\]| dot ")
SPOKEN_MAIL = re.compile(
    r"\b[A-Za-z0-9._-]{2,64} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{2,64} ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z]{2,12}\b")
NUMBER = re.compile(r"(?<![0-9A-Za-z.,+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")

# Gazetteers: public mail domains and top-level names, and public key prefixes.
MAIL_DOMAINS = re.compile(r"(?:gmail|yahoo|hotmail|outlook|proton|icloud)|(?:com|org|net|edu|gov|de|fr|es|uk)$", re.I)
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_", "pk_", "xoxb-", "xoxp-", "AIza", "glpat-")
CUES = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "secret": re.compile(r"(?:pass(?:word|wd)?|token|secret|key|auth)\W{1,5}$", re.I),
    "contact": re.compile(r"mail|contact|write|reach", re.I),
    "number": re.compile(r"(?:phone|tel|call|mobile|fax|ssn|passport|account|iban)\W{0,3}(?:no|number)?\W{0,3}$", re.I),
}
CUE_WIDTH = 24


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)] for c in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def mail_spans(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping mail addresses, in time linear in the text."""
    spans, begin = [], 0
    at = text.find("@")
    while at >= 0:
        local = text[begin:at]
        start = begin + len(local.rstrip(LOCAL_PART))
        begin = at + 1
        if start < at and (m := DOMAIN.match(text, at)):
            spans.append((start, m.end()))
            begin = m.end()
        at = text.find("@", begin)
    return spans


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the well-formed spans of ``text``, in order."""
    found = [(s, 0, e) for s, e in mail_spans(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def key_spans(text: str) -> list[tuple[int, int]]:
    """Runs of 16 or more letters and digits, ``_`` and ``-`` that hold a digit."""
    spans, begin = [], 0
    while m := DIGIT.search(text, begin):
        start = begin + len(text[begin:m.start()].rstrip(KEY_LETTERS))
        begin = KEY_REST.match(text, m.start()).end()
        if begin - start >= 16:
            spans.append((start, begin))
    return spans


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Looser candidates that touch no span in ``taken`` and not each other."""
    found = [(s, 4, e) for s, e in key_spans(text)]
    if SPOKEN_DOT.search(text):
        found += [(m.start(), 5, m.end()) for m in SPOKEN_MAIL.finditer(text)]
    found += [(m.start(), 6, m.end()) for m in NUMBER.finditer(text)]
    if not found:
        return []
    kept, end = [], 0
    order = sorted([(s, 0, k, e) for s, k, e in taken] + [(s, 1, k, e) for s, k, e in found])
    later = math.inf
    ahead = []  # start of the next taken span, from the right
    for s, loose, k, e in reversed(order):
        ahead.append(later)
        if not loose:
            later = s
    for (s, loose, k, e), after in zip(order, reversed(ahead), strict=True):
        if not loose:
            end = max(end, e)
        elif s >= end and e <= after:
            kept.append((s, k, e))
            end = e
    return kept


def votes(text: str, kind: int, start: int, end: int) -> tuple[int, int, int]:
    """Votes of the format, gazetteer and context labelers: 2 for, 1 none, 0 against."""
    name, span = KINDS[kind], text[start:end]
    digits = sum(map(span.count, "0123456789"))
    if kind < 4:
        form = 2
    elif name == "secret":
        mixed = digits >= 4 and digits < len(span) and len(set(span)) >= 8
        form = 2 if mixed else 0
    elif name == "contact":
        form = 2 if re.search(r"[(\[]", span) else 1
    else:
        form = 2 if re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{2,3}[ .-][0-9]{4}", span) else 0
    if name in ("email", "contact"):
        known = 2 if MAIL_DOMAINS.search(span) else 0
    elif name == "secret":
        known = 2 if span.startswith(KEY_PREFIXES) else 1
    elif name == "card":
        known = 2 if span[0] in "3456" else 1
    elif name == "ip":
        known = 0 if span.startswith(("0.", "255.")) else 1
    else:
        known = 2 if span.startswith(("+1", "+3", "+4")) else 1
    cue = 2 if CUES[name].search(text[max(0, start - CUE_WIDTH):start]) else 1
    return form, known, cue


def _shape(span: str) -> str:
    digits = sum(map(span.count, "0123456789"))
    upper, lower = span != span.lower(), span != span.upper()
    # Very long runs, such as encoded files, are a class of their own.
    length = 8 if len(span) > 512 else min(len(span) // 8, 7)
    return f"{length}{4 * digits // len(span)}{int(upper)}{int(lower)}"


def _scan():
    def work(texts: list) -> list[list]:
        counts: list[list[int]] = [[], [], [], []]
        base, spans = [], []
        for text in texts:
            text = text or ""
            own = base_spans(text)
            kinds = [k for _, k, _ in own]
            for i, column in enumerate(counts):
                column.append(kinds.count(i))
            base.append(",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in own))
            spans.append([
                {"start": s, "kind": k, "end": e,
                 "pattern": f"{k}{''.join(map(str, votes(text, k, s, e)))}{_shape(text[s:e])}"}
                for s, k, e in sorted(own + loose_spans(text, own))])
        return [*counts, base, spans]

    return work


def candidates(docs: DataFrame) -> DataFrame:
    """Well-formed spans and looser candidates of every whole text, with votes and shapes."""
    return map_texts(docs, ["doc_id"], (
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base string, "
        "spans array<struct<start: bigint, kind: int, end: bigint, pattern: string>>"), _scan)


def estimate_reliability(ballots: np.ndarray, counts: np.ndarray, rounds: int = 100
                         ) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    ``ballots`` holds one row per pattern and one column per labeler (0 against,
    1 none, 2 for). Returns each pattern's probability of being personal data
    and the table P(vote | class) by labeler, class and vote.
    """
    # The majority vote starts the search, so class 1 stays "personal".
    belief = 1 / (1 + np.exp(-1.5 * (ballots - 1).sum(axis=1)))
    rates = np.zeros((ballots.shape[1], 2, 3))
    for _ in range(rounds):
        classes = np.stack([1 - belief, belief]) * counts
        prior = (classes.sum(axis=1) + 1) / (counts.sum() + 2)
        for j in range(ballots.shape[1]):
            for v in range(3):
                rates[j, :, v] = classes[:, ballots[:, j] == v].sum(axis=1) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        score = np.log(prior)[:, None] + sum(np.log(rates[j][:, ballots[:, j]]) for j in range(ballots.shape[1]))
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -60, 60)))
        if np.abs(new - belief).max() < 1e-6:
            return new, rates
        belief = new
    return belief, rates


def train_span_classifier(patterns: list[str], counts: list[int]) -> dict[str, float]:
    """Probability of personal data for each distinct (kind, votes, shape) pattern.

    A logistic model on one-hot kind, votes and shape is fitted to the
    posteriors of the vote model, each pattern weighted by its count.
    """
    if not patterns:
        return {}
    weight = np.asarray(counts, float)
    ballots = np.array([[int(c) for c in p[1:4]] for p in patterns])
    target, _ = estimate_reliability(ballots, weight)
    names = sorted({(i, c) for p in patterns for i, c in enumerate(p)})
    column = {n: i for i, n in enumerate(names)}
    x = np.zeros((len(patterns), len(names) + 1))
    x[:, -1] = 1
    for r, p in enumerate(patterns):
        x[r, [column[i, c] for i, c in enumerate(p)]] = 1
    w = np.zeros(x.shape[1])
    share = np.sqrt(weight) / np.sqrt(weight).sum()
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (p - target)) + 1e-3 * w
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w -= np.linalg.solve(hessian, gradient)
    return dict(zip(patterns, (1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))).tolist(), strict=True))


def span_classifier(scanned: DataFrame) -> dict[str, float]:
    """The classifier's probability for every pattern that occurs in ``scanned`` candidates."""
    table = (scanned.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count()
             .orderBy("pattern").collect())
    return train_span_classifier([r["pattern"] for r in table], [r["count"] for r in table])


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Personal-data spans of every document: counts of well-formed kinds and all spans.

    ``base`` lists the well-formed spans as kind:start:end (code points, end
    exclusive); ``found`` holds all accepted spans in order of their start. A
    null or empty text has no spans; repeated rows are scanned each.
    """
    scanned = saved(candidates(docs), "personal_data")
    accepted = [p for p, c in span_classifier(scanned).items() if c >= least]
    accepted = F.array(*map(F.lit, accepted)).cast("array<string>")
    return scanned.withColumn("found", F.filter("spans", lambda s: (
        s["kind"] < len(BASE_KINDS)) | F.array_contains(accepted, s["pattern"]))).drop("spans")


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the well-formed spans, and all spans."""
    names = F.array(*map(F.lit, KINDS))
    text = F.array_join(F.transform("found", lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    return find_personal_data(documents(spark, tables)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.sha2("base", 256).alias("base_sha256"), text.alias("spans"))


def redact(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with every personal-data span of ``text`` replaced by its kind, as in ``<email>``.

    Keeps the columns of ``docs``; null texts stay null. Each text is scanned
    again when it is cleaned, so repeated ids cannot mix.
    """
    chance = span_classifier(saved(candidates(docs), "personal_data"))
    accepted = {p for p, c in chance.items() if c >= least}

    def setup():
        def clean(text: str | None) -> str | None:
            if not text:
                return text
            own = base_spans(text)
            loose = [(s, k, e) for s, k, e in loose_spans(text, own)
                     if f"{k}{''.join(map(str, votes(text, k, s, e)))}{_shape(text[s:e])}" in accepted]
            parts, end = [], 0
            for s, k, e in sorted(own + loose):
                if s >= end:
                    parts += [text[end:s], f"<{KINDS[k]}>"]
                end = max(end, e)
            return "".join(parts) + text[end:] if parts else text

        return lambda texts: [[clean(t) for t in texts]]

    others = [c for c in docs.columns if c != "text"]
    return map_texts(docs, others, "text string", setup).select(*docs.columns)
