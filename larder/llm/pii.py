"""Personal data in texts: patterns propose spans, checksums and nearby words decide.

Four kinds are always kept once their own rule holds: e-mail addresses, IPv4
addresses, card numbers (Luhn) and international phone numbers.  Account
numbers (IBAN, remainder modulo 97), national ids, local phone numbers and
secret keys start with a score of their kind; a valid checksum and telling
words just before them add to it, and they count from ``ACCEPT`` on.  Keys whose form
names their issuer, private key blocks and signed tokens are secrets without
further evidence; a value assigned to a password or key is one if it looks random.
"""

from __future__ import annotations

import binascii
import hashlib
import json
import re
from base64 import urlsafe_b64decode
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table
from larder.llm.words import slices

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
BASE_KINDS = ("email", "ip", "card", "phone")

ACCEPT = 0.5
CONTEXT_CHARS = 40
# kind: pattern, score before any evidence, words that raise it.
SCORED = {
    "iban": (re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"), 0.1, ("iban", "account", "konto", "compte", "cuenta")),
    "national_id": (re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), 0.2, ("ssn", "social security", "national id", "tax id")),
    "local_phone": (re.compile(r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"), 0.2, ("phone", "call", "tel", "mobile", "fax")),
    "secret": (re.compile(r"(?<![0-9A-Za-z])[0-9a-f]{32,128}(?![0-9A-Za-z])"), 0.2, ("token", "key", "secret", "password")),
}
KINDS = (*BASE_KINDS, *SCORED)
# Access keys of common services, by the prefix each gives them.
ISSUED_KEY = re.compile(
    r"(?<![0-9A-Za-z_-])(?:"
    r"(?:AKIA|ASIA)[0-9A-Z]{16}"
    r"|AIza[0-9A-Za-z_-]{35}"
    r"|gh[opsur]_[0-9A-Za-z]{36,255}"
    r"|github_pat_[0-9A-Za-z_]{22,255}"
    r"|glpat-[0-9A-Za-z_-]{20,64}"
    r"|hf_[0-9A-Za-z]{30,64}"
    r"|npm_[0-9A-Za-z]{36}"
    r"|[prs]k_(?:live|test)_[0-9A-Za-z]{16,255}"
    r"|sk-[0-9A-Za-z_-]{20,255}"
    r"|xox[abeoprs]-[0-9A-Za-z-]{10,255}"
    r")(?![0-9A-Za-z_-])")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END (?:[A-Z]+ ){0,3}PRIVATE KEY-----")
SIGNED_TOKEN = re.compile(r"(?<![0-9A-Za-z_-])(eyJ[0-9A-Za-z_-]++)\.[0-9A-Za-z_-]++\.[0-9A-Za-z_-]++")
ASSIGNED = re.compile(
    r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|private|secret|auth)[_\x20-]?key)[\"']?\x20?[:=]{1,2}\x20?[\"']?"
    r"([^\s\"'<>,;]{8,256})(?![^\s\"'<>,;])")
Span = tuple[int, int, str]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(c)] if k % 2 else int(c) for k, c in enumerate(reversed(number))) % 10 == 0


def small(number: str) -> bool:
    """TRUE up to 255, whatever the leading zeros."""
    plain = number.lstrip("0")
    return len(plain) < 4 and int(plain or 0) < 256


def mod97(account: str) -> bool:
    """The IBAN check: country and check digits moved last, letters as 10 to 35, remainder 1."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; each is found from its @, so long runs of letters cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    found = [(a, b, "email") for a, b in emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(small(p) for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 14 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return found


def signed(header: str) -> bool:
    """TRUE if a token's first part holds a JSON object that names the algorithm of its signature."""
    try:
        return "alg" in json.loads(urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (binascii.Error, ValueError, TypeError, RecursionError):
        return False


def looks_random(value: str) -> bool:
    """TRUE for values with digits and letters, most characters different from each other up to a length of 16."""
    kinds = sum(any(test(c) for c in value) for test in (str.isdigit, str.islower, str.isupper))
    return kinds > 1 and any(map(str.isdigit, value)) and len(set(value)) >= min(len(value), 16) // 2 + 1


def secret_spans(text: str) -> list[Span]:
    """Leftmost secrets that their form gives away, none inside another."""
    found = [m.span() for m in ISSUED_KEY.finditer(text)]
    found += [m.span() for m in PRIVATE_KEY.finditer(text)]
    found += [m.span() for m in SIGNED_TOKEN.finditer(text) if signed(m[1])]
    found += [m.span(1) for m in ASSIGNED.finditer(text) if looks_random(m[1])]
    spans, reach = [], 0
    for a, b in sorted(found, key=lambda s: (s[0], -s[1])):
        if a >= reach:
            spans.append((a, b, "secret"))
            reach = b
    return spans


def scored_spans(text: str) -> list[Span]:
    found = secret_spans(text)
    taken = {(a, b) for a, b, _ in found}
    for kind, (pattern, score, words) in SCORED.items():
        for m in pattern.finditer(text):
            before = text[max(0, m.start() - CONTEXT_CHARS) : m.start()].lower()
            evidence = 0.4 * any(w in before for w in words)
            if kind == "iban":
                evidence += 0.6 if mod97(m[0]) else -1
            if score + evidence >= ACCEPT and m.span() not in taken:
                found.append((*m.span(), kind))
    return found


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that their own rule settles, and all spans; scored ones give way where they overlap."""
    base = in_order(base_spans(text))
    starts = [a for a, _, _ in base]
    reach = [0, *accumulate((b for _, b, _ in base), max)]  # how far the first spans reach
    free = [s for s in scored_spans(text) if reach[bisect_left(starts, s[1])] <= s[0]]
    return base, in_order(base + free)


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def report_batch(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        base, every = find_spans(text.as_py() or "")
        kinds = [s[2] for s in base]
        rows.append({f"n_{k}": kinds.count(k) for k in BASE_KINDS}
                    | {"base_sha256": hashlib.sha256(written(base).encode()).hexdigest(), "spans": written(every)})
    return pa.array(rows, pa.struct([*((f"n_{k}", pa.int64()) for k in BASE_KINDS), ("base_sha256", pa.string()), ("spans", pa.string())]))


def span_report(text: str) -> Column:
    """Counts of the base kinds, a digest of their places, and all places, as one structure."""
    counts = ", ".join(f"n_{k}: bigint" for k in BASE_KINDS)
    return F.arrow_udf(report_batch, f"struct<{counts}, base_sha256: string, spans: string>")(text)


def masked(text: str) -> str:
    """``text`` with each span replaced by its kind in square brackets; overlapping spans become one."""
    out, done = [], 0
    for a, b, kind in find_spans(text)[1]:
        if a >= done:
            out += [text[done:a], f"[{kind}]"]
        done = max(done, b)
    return "".join(out) + text[done:]


def mask_batch(texts: pa.Array) -> pa.Array:
    parts = [pa.array([None if t is None else masked(t) for t in part.to_pylist()], pa.string()) for part in slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; null texts stay null, and all other columns stay."""
    return docs.withColumn("text", F.arrow_udf(mask_batch, "string")("text"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document.

    A null text counts as empty.  Each row of the table gives one row, repeated rows too.
    Places are ``kind:start:end`` in code points, the end exclusive.
    """
    return corpus_table(spark, root, "documents").select("doc_id", span_report("text").alias("r")).select("doc_id", "r.*")
