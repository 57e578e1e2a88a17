"""Secrets in texts: known forms, and strings that compress badly where secrets stand.

Three forms are matched wherever they occur: assignments to a password-like
name, access key identifiers and long hexadecimal strings. Other candidates stand
in a sensitive context: a long string of letters and digits after a sensitive word
or with the prefix of a known service, a quoted value assigned to such a word, a
password in a URL, the body of a private key. A candidate is compressed by zstandard with a dictionary of the text around it and
of common identifiers; its marginal bytes tell how much of it is new. Words,
paths and repeated strings are cheap; random keys are not and are reported.

Null and empty texts have no spans. Spans are in code points, ends exclusive.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Any of these in lower-cased text means that an assignment or a candidate can follow.
SENSITIVE = ("passw", "secret", "token", "api_key", "apikey", "credential", "auth", "bearer", "pass", "pwd", "key")
#: Prefixes that services give their tokens; they are part of the token.
PREFIXES = ("ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "rk_live_", "npm_", "AIza")
SENSITIVE_WORD = re.compile(f"{'|'.join(SENSITIVE)}|(?=(?-i:{'|'.join(PREFIXES)}))", re.IGNORECASE | re.ASCII)
#: Values whose place alone makes them candidates, however they are spelled (group 1).
PLACED = (
    re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*+([^-]++)-----END"),
    re.compile(r"://[^\s:/@]*+:([^\s:/@]{6,}+)@"),
    re.compile(r"(?:pass[a-z]*+|pwd|secret|token|key)[\"']?\x20*[:=]\x20*(?:\"(?=([^\s\"]{8,}+)\")|'(?=([^\s']{8,}+)'))",
               re.IGNORECASE | re.ASCII),
)
#: Characters after a sensitive word in which a candidate may start.
REACH = 48
#: Shortest candidate, padding included.
LEAST = 16
#: A candidate can follow "=" directly, as in NAME=value; it holds "=" only as padding at its end.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{14,}+(?:=+(?![A-Za-z0-9+/_=-]))?")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
#: Text around a candidate that may explain it.
AROUND = 2000
#: Share of a candidate's length that random base-64 text needs, less some tolerance.
NOVEL = 0.7
#: Identifiers and values that often stand beside sensitive words without being secret.
IDENTIFIERS = (
    "authorization authentication authenticate author authority access_token refresh_token client_secret "
    "password_hash password_reset secret_key secretKeyRef api_key_id apiKeyName token_type bearer basic "
    "Content-Type application/json charset=utf-8 https://www.example.com/index.html localhost 127.0.0.1 "
    "true false null none undefined default changeme placeholder username user_id session environment "
    "process.env os.environ getenv config settings credentials private_key public_key certificate "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000-0000-0000-0000-000000000000"
).encode()
KINDS = ("assign", "access", "hex", "novel")


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms, kinds as numbers in KINDS."""
    lower, spans = text.lower(), []
    if any(word in lower for word in SENSITIVE[:5]):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def marginal_bytes(text: str, start: int, end: int) -> int:
    """Compressed bytes that the string adds to its surroundings."""
    around = (text[max(0, start - AROUND):start] + " " + text[end:end + AROUND]).encode()
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)
    return len(packer.compress(text[start:end].encode())) - len(packer.compress(b""))


def novel(text: str, start: int, end: int) -> bool:
    value = text[start:end]
    return bool(DIGIT.search(value) and LETTER.search(value)) and marginal_bytes(text, start, end) >= NOVEL * len(value)


def placed_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of novel values in places for secrets, unless a known form covers them."""
    found = [m.span(m.lastindex) for pattern in PLACED for m in pattern.finditer(text)]
    covered = {start: end for start, _, end in known}
    ends = {end for _, _, end in known}
    return [(start, 3, end) for start, end in sorted(set(found))
            if covered.get(start, 0) < end and end not in ends and novel(text, start, end)]


def novel_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of novel strings after sensitive words, found in one pass over the text."""
    known = sorted(known)
    spans, passed, at = [], 0, 0
    candidate = None
    for word in SENSITIVE_WORD.finditer(text):
        at = max(at, word.end())
        while True:
            if candidate is None or candidate.start() < at:
                candidate = CANDIDATE.search(text, at)
                if candidate is None:
                    return spans
            start, end = candidate.span()
            if start > word.end() + REACH:
                break
            at = end
            while passed < len(known) and known[passed][2] <= start:
                passed += 1
            free = passed == len(known) or known[passed][0] >= end
            if free and end - start >= LEAST and novel(text, start, end):
                spans.append((start, 3, end))
    return spans


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end), by start and then kind."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        offsets, rows = [0], []
        for value in texts:
            if content := value.as_py():
                known = known_spans(content)
                known += placed_spans(content, known)
                rows += sorted(known + novel_spans(content, known))
            offsets.append(len(rows))
        start, kind, end = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array([KINDS[k] for k in kind], pa.string()), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
            ["kind", "start", "end"]))

    return spans(text)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each secret replaced by a mark; null stays null."""
    # Overlapping spans: what follows starts after all that came before it.
    step = F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            F.when(x["start"] < s["at"], s["done"]).otherwise(
                F.concat(s["done"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("[secret]"))).alias("done"),
            x["end"].alias("at"))))
    return F.when(F.size(spans) > 0, F.concat(step["done"], F.substring(text, step["at"] + 1, F.length(text)))).otherwise(text)
