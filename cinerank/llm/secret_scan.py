"""Finds credentials in texts by fixed patterns and by a linear-chain random field.

The patterns know assignments to telling names, cloud access ids and long hexadecimal
strings. The random field tags the words of a text as outside, begin or inside of a secret,
so a key wrapped over lines is one secret. Evidence comes from a word's shape, the words
around it and the file it stands in; Viterbi finds the best states. A plain word (under twenty
letters, all capital or small but for the first) with no telling name or assignment before it
speaks for nothing but outside. The field learns so, and such words part a text into independent chains.

The field is trained on each run: on a bounded sample of the texts, labelled by the
patterns, and on generated lines that show forms the sample may lack.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.texts import map_rows

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

WORD = re.compile(r"[A-Za-z0-9+/_.-]++=*")
# A word that is not plain by itself, and what makes the words after it worth a look.
ODD = re.compile(r"(?<![A-Za-z0-9+/_.-])(?![A-Z]{1,19}+[.]?+(?![A-Za-z0-9+/_.-]))"
                 r"(?:[A-Za-z][a-z]{19}|[A-Za-z]?+[a-z]*+(?=[A-Z0-9+/_-]|[.][A-Za-z0-9]))[A-Za-z0-9+/_.-]*+=*")
HINT = re.compile(r"(?i)passw|pwd|secret|token|key|auth|bearer|credential|private")
LEAD = re.compile(HINT.pattern + "|[:=]")
# Characters after a telling name in which it counts.
NEAR = 32
OUTSIDE, BEGIN, INSIDE = range(3)

# Texts of each sort, with and without a known secret, and characters of one that train the field.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 50_000
GENERATED = 600
STEPS = 150
FORBIDDEN = -1e4

EVIDENCE = ("any len0 len4 len8 len12 len16 len24 len40 digits hex upper_digits lower_digits mixed letters capitals camel "
            "unspeakable base64 dotted scrambled hint assigned hint_assigned address whole_line code_file "
            "hinted_long hinted_letters named dashed_letters path").split()
INDEX = {name: i for i, name in enumerate(EVIDENCE)}


@dataclass(frozen=True)
class Secret:
    """A finding: its kind, its span, and where in it the secret value starts."""

    kind: str
    start: int
    end: int
    value: int


def pattern_secrets(text: str) -> list[Secret]:
    """Findings of the fixed patterns, leftmost and without overlap within each kind."""
    found = [Secret("assign", m.start(), m.end(), m.start(1)) for m in ASSIGN.finditer(text)
             if m.end(1) - m.start(1) >= 12]
    found += [Secret("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [Secret("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    return found


def chains(text: str, every: bool = False) -> list[list[tuple[int, int]]]:
    """Spans of the words to tag. Plain words part chains; with ``every`` they are in them too."""
    if every:
        return [[match.span() for match in WORD.finditer(text)]]
    spans = dict(match.span() for match in ODD.finditer(text))
    read = 0
    for lead in LEAD.finditer(text):
        # From the word that the name is part of, or follows, to the last that starts near it.
        at = max(read, lead.end())
        while (match := WORD.search(text, at, lead.end() + 2 * NEAR)) and match.start() <= lead.end() + NEAR:
            if match.start() not in spans and (match.start() == 0 or not WORD.match(text[match.start() - 1])):
                spans[match.start()] = WORD.match(text, match.start()).end()
            at = read = max(match.end(), spans.get(match.start(), 0))
    result: list[list[tuple[int, int]]] = []
    last = None
    for span in sorted(spans.items()):
        if last is not None and not WORD.search(text, last, span[0]):
            result[-1].append(span)
        else:
            result.append([span])
        last = span[1]
    return result


def evidence(text: str, start: int, end: int, code_file: bool) -> list[int]:
    """What speaks for or against the word at ``start`` being part of a secret."""
    value, before = text[start:end].rstrip("."), text[max(0, start - NEAR):start]
    size = len(value)
    found = ["any", next(name for limit, name in ((4, "len0"), (8, "len4"), (12, "len8"), (16, "len12"), (24, "len16"),
                                                  (40, "len24"), (1 << 62, "len40")) if size < limit)]
    upper, lower = value.lower() != value, value.upper() != value
    digits = re.search("[0-9]", value)
    if not digits:
        found.append("letters" if lower else "capitals")
        if re.search("[a-z][A-Z]", value):
            found.append("camel")
        if re.search("(?i)[bcdfghjklmnpqrstvwxz]{5}", value):
            found.append("unspeakable")
        if re.fullmatch("[a-zA-Z]+([-_][a-zA-Z]+){2,}", value):
            found.append("dashed_letters")
    elif not (upper or lower):
        found.append("digits")
    elif re.fullmatch("[0-9a-f]+", value):
        found.append("hex")
    else:
        found.append("mixed" if upper and lower else "upper_digits" if upper else "lower_digits")
    if re.search("[+/=]", value):
        found.append("base64")
    if value.count("/") >= 2 and not digits:
        found.append("path")
    if value.count(".") + value.count("-") >= 2:
        found.append("dotted")
    if digits and len(re.findall("[0-9]+", value)) >= 3 and (upper or lower) and "." not in value:
        found.append("scrambled")
    hint, assigned = HINT.search(before), re.search(r"""[:=]\s*["']?$""", before)
    if hint:
        found += ["hint"] + ["hinted_long"] * (size >= 12) + ["hinted_letters"] * (not digits)
    if assigned:
        found += ["assigned"] + ["hint_assigned"] * bool(hint)
    if HINT.search(value[:12]):
        found.append("named")
    if before[-1:] == "@" or text[end:end + 1] == "@" or "://" in before[-10:]:
        found.append("address")
    if before[-1:] in ("", "\n") and text[end:end + 1] in ("", "\n"):
        found.append("whole_line")
    if code_file:
        found.append("code_file")
    return [INDEX[name] for name in found]


def is_code(text: str) -> bool:
    """Whether a file looks like source code or configuration."""
    return text.count(";\n") + text.count("{\n") + text.count('":') > text.count("\n") // 4 + 1


def generated_lines(count: int = GENERATED, seed: int = 7) -> list[tuple[str, list[tuple[int, int]]]]:
    """Invented lines with the spans of the secrets in them, half of them without any."""
    rng = random.Random(seed)

    def some(alphabet: str, size: int) -> str:
        return "".join(rng.choices(alphabet, k=size - 1)) + rng.choice(string.digits)

    def word() -> str:
        return "".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(rng.randrange(1, 5))) + rng.choice(
            ["", "n", "s", "r", "ing"])

    base64 = string.ascii_letters + string.digits + "+/"
    lines = []
    for _ in range(count // 2):
        name = rng.choice(["pwd", "auth", "private_key", "credential", "access key", "Authorization: Bearer", "client key"])
        sort = rng.random()
        if sort < 0.2:
            value = rng.choice("-_").join(word() + word() for _ in range(rng.randrange(3, 6)))
        elif sort < 0.4:
            value = "".join(rng.choices(rng.choice([string.ascii_letters, string.ascii_lowercase]), k=rng.randrange(16, 48)))
        else:
            value = some(rng.choice([base64[:62], base64, string.ascii_lowercase + string.digits]), rng.randrange(16, 64))
        head = f"{rng.choice(['set', 'the', 'use'])} {name}{rng.choice([' = ', ': ', ' ', '=' + chr(34)])}"
        if sort < 0.4 and name != "Authorization: Bearer":
            head = head.rstrip(' "=:') + rng.choice([" = ", ": ", "="])
        if rng.random() < 0.3:
            value = "\n".join(some(base64, 64) for _ in range(rng.randrange(2, 6)))
            head = "-----BEGIN PRIVATE KEY-----\n"
        lines.append((f"{head}{value}\n{word()} {word()}", [(len(head), len(head) + len(value))]))
        plain = rng.choice([
            f"call 555-{rng.randrange(1000, 9999)}-{rng.randrange(1000, 9999)} today",
            f"see https://example.org/{some(string.ascii_lowercase, 9)}/page-{rng.randrange(99)}.html",
            f"released 20{rng.randrange(10, 30)}-{rng.randrange(10, 12)}-{rng.randrange(10, 28)} as version {rng.randrange(9)}.12.{rng.randrange(99)}-beta",
            f"host{rng.randrange(99)}.example.com has address 10.{rng.randrange(99, 256)}.{rng.randrange(99)}.17",
            f"order {rng.randrange(10**9, 10**12)} shipped", f"key figures for quarter{rng.randrange(1, 5)}-2020 rose",
            f"write to {some(string.ascii_lowercase, 9)}@mail{rng.randrange(9)}.example.com",
            f"the {rng.choice(['key', 'secret', 'token', 'author', 'private'])} {word()} {word()}: {word()} {word()} {word()}",
            f"{rng.choice(['password', 'secret', 'key', 'auth'])}: {word()} {word()} {word()}",
            f"state-of-the-art {word()}-{word()} and {word()}-{word()}-{word()}, {word().upper()} {word().title()}{word().title()}",
            f"{word()}_{word()}_{word()} = {word()}({word()}.{word()}, key={word()})",
            " ".join(word() + word() + word() + word() + word() for _ in range(3)),
            " ".join(word() for _ in range(12)).capitalize() + "."])
        lines.append((plain, []))
    return lines


class SecretField:
    """Weights of the random field, its training and its decoding."""

    def __init__(self):
        self.emit = np.zeros((len(EVIDENCE), 3))
        self.move = np.zeros((4, 3))  # the last row leads into a chain
        self.move[[OUTSIDE, 3], INSIDE] = FORBIDDEN

    def fit(self, examples: list[tuple[str, list[tuple[int, int]]]]) -> SecretField:
        """Maximises the penalised likelihood of the states that the given spans imply."""
        by_length: dict[int, list] = {}
        for text, spans in examples:
            code = is_code(text)
            for chain in chains(text, every=len(text) < 500):
                if not chain:
                    continue
                states, last = [], None
                for start, end in chain:
                    owner = next((span for span in spans if start < span[1] and span[0] < end), None)
                    states.append(OUTSIDE if owner is None else INSIDE if owner == last else BEGIN)
                    last = owner
                row = np.zeros((len(chain), len(EVIDENCE)))
                for place, (start, end) in enumerate(chain):
                    row[place, evidence(text, start, end, code)] = 1
                by_length.setdefault(len(chain), []).append((row, states))
        batches = [(np.stack([row for row, _ in rows]), np.array([states for _, states in rows]))
                   for rows in by_length.values()]
        total = sum(len(states) for _, states in batches) or 1
        speeds = [np.full(self.emit.shape, 1e-4), np.full(self.move.shape, 1e-4)]
        for _ in range(STEPS if batches else 0):
            slopes = [-0.0005 * self.emit, -0.0005 * np.where(self.move > FORBIDDEN / 2, self.move, 0)]
            for x, states in batches:
                self._add_slope(x, states, slopes, total)
            slopes[1][[OUTSIDE, 3], INSIDE] = 0
            for weights, slope, speed in zip((self.emit, self.move), slopes, speeds, strict=True):
                speed += slope ** 2
                weights += 0.3 * slope / np.sqrt(speed)
        return self

    def _add_slope(self, x: np.ndarray, states: np.ndarray, slopes: list[np.ndarray], total: int) -> None:
        """Observed minus expected counts of chains of one length, by forward and backward sums."""
        scores = x @ self.emit
        length = scores.shape[1]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + self.move[3]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.move[:3], axis=1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(self.move[:3] + (scores + behind)[:, t + 1, None, :], axis=2)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        truth = np.eye(3)[states]
        gap = truth - np.exp(ahead + behind - whole[..., None])
        slopes[0] += np.einsum("rtf,rts->fs", x, gap) / total
        slopes[1][3] += gap[:, 0].sum(axis=0) / total
        for t in range(1, length):
            pairs = np.exp(ahead[:, t - 1, :, None] + self.move[:3] + (scores + behind)[:, t, None, :] - whole[..., None])
            slopes[1][:3] += (np.einsum("ra,rb->ab", truth[:, t - 1], truth[:, t]) - pairs.sum(axis=0)) / total

    def secrets(self, text: str, every: bool = False) -> list[Secret]:
        """Spans that the best states mark as secrets; ``every`` has all words tagged in one chain."""
        found: list[Secret] = []
        code = None
        for chain in chains(text, every):
            if not chain:
                continue
            code = is_code(text) if code is None else code
            scores = [self.emit[evidence(text, start, end, code)].sum(axis=0) for start, end in chain]
            if len(chain) == 1:
                states = [int((scores[0] + self.move[3]).argmax())]
            else:
                best, back = scores[0] + self.move[3], []
                for score in scores[1:]:
                    options = best[:, None] + self.move[:3]
                    back.append(options.argmax(axis=0))
                    best = options.max(axis=0) + score
                states = [int(best.argmax())]
                for came_from in reversed(back):
                    states.append(int(came_from[states[-1]]))
            for (start, end), state in zip(chain, reversed(states), strict=True):
                if state == BEGIN:
                    found.append(Secret("model", start, end, start))
                elif state == INSIDE:
                    found[-1] = Secret("model", found[-1].start, end, found[-1].value)
        return found


def uncovered(text: str, secret: Secret, fixed: list[Secret]) -> list[Secret]:
    """The parts of a finding that no finding of ``fixed`` covers, without quotes and space around them."""
    parts, at = [], secret.start
    for known in [*sorted(fixed, key=lambda s: s.start), Secret("", secret.end, secret.end, secret.end)]:
        if known.end < at or known.start > secret.end:
            continue
        end = known.start
        while known.kind == "assign" and end > at and not text[end - 1].isspace():
            end -= 1  # the front of the name that the value is assigned to
        part = text[at:end]
        start = at + len(part) - len(part.lstrip(" \t\r\n\"'\\"))
        end = at + len(part.rstrip(" \t\r\n\"'\\"))
        if start < end:
            parts.append(Secret(secret.kind, start, end, start))
        at = max(at, known.end)
    return parts


def all_secrets(text: str, field: SecretField) -> list[Secret]:
    """Pattern findings and what the field finds outside of them, by start, then kind."""
    fixed = pattern_secrets(text)
    # Findings of one kind do not overlap, so those that touch a span follow each other.
    kinds = [sorted((s for s in fixed if s.kind == kind), key=lambda s: s.start) for kind in KINDS[:3]]
    at = [0] * len(kinds)
    added = []
    for secret in field.secrets(text):
        near = []
        for k, known in enumerate(kinds):
            while at[k] < len(known) and known[at[k]].end <= secret.start:
                at[k] += 1
            after = at[k]
            while after < len(known) and known[after].start < secret.end:
                near.append(known[after])
                after += 1
        added += uncovered(text, secret, near)
    return sorted(fixed + added, key=lambda s: (s.start, KINDS.index(s.kind)))


def train_field(docs: DataFrame, text_col: str = "text") -> SecretField:
    """A field fitted to at most ``2 * SAMPLE_TEXTS`` texts of ``docs`` and to generated lines."""
    short = docs.select(text_col).where(F.length(text_col) < SAMPLE_CHARS)
    known = F.col(text_col).rlike("AKIA[A-Z0-9]{14}|(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]")
    sample = [row[0] for part in (short.where(known), short.where(~known))
              for row in part.limit(SAMPLE_TEXTS).collect()]
    # A string of digits alone is a number of some other kind, not a credential.
    labelled = [(text, [(s.value, s.end) for s in pattern_secrets(text) if not text[s.value:s.end].isdigit()])
                for text in sample]
    return SecretField().fit(labelled + generated_lines())


def find_secrets(docs: DataFrame, field: SecretField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and its secrets (kind, start, end, value) in order.

    Places are in code points, the end is exclusive. A null text counts as empty. Null ids
    and repeated rows are passed through; other columns are ignored.
    """
    def convert(rows):
        for key, text in rows:
            yield key, [vars(secret) for secret in all_secrets(text or "", field)]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), convert,
                    f"`{id_col}` {kind}, secrets array<struct<kind:string,start:int,end:int,value:int>>")


def redact_secrets(docs: DataFrame, field: SecretField, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret value in ``text_col`` replaced by ``mark``; nulls stay null."""
    place = docs.columns.index(text_col)

    def redact(text: str) -> str:
        parts, at = [], 0
        for secret in all_secrets(text, field):
            if secret.end > at:
                parts += [text[at:max(at, secret.value)], mark]
                at = secret.end
        return "".join([*parts, text[at:]])

    def convert(rows):
        for row in rows:
            text = row[place]
            yield (*row[:place], text and redact(text), *row[place + 1:])

    return map_rows(docs, convert, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), chunk=256)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return find_secrets(docs, train_field(docs)).select(
        "doc_id", *counts,
        F.expr(f"sha2({joined.format('filter(secrets, s -> s.kind <> \"model\")')}, 256)").alias("base_sha256"),
        F.expr(joined.format("secrets")).alias("spans"))
