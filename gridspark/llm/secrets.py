"""Secrets in texts: fixed patterns, and strings that zstandard cannot predict.

Three patterns find assigned credentials, access keys and long hex strings.  The novelty
scan then looks at long tokens close to a sensitive word: a token is compressed after its
surrounding text, with a dictionary of common identifiers, and reported when it costs nearly
a byte per character or nearly as much as random characters in its place.  The latter counts for
long tokens, whose characters even random strings share cheaply.  Identifiers and prose compress
away; keys do not.
"""

from __future__ import annotations

import hashlib
import re
import string
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.tables import read_table

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

_SENSITIVE = re.compile(r"(?:key|token|secret|passw|passphrase|auth|credential|bearer|signature)",
                        re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[A-Za-z0-9+/_=~.-]{16,}")
CONTEXT_CHARS = 160
REACH_CHARS = 64
NOVEL_SHARE = 0.9          # of a byte per character, or of what random characters cost

# Words that code and configuration repeat around credentials; they prime the compressor.
IDENTIFIERS = """access account address api application archive array authorization available
background backend base64 boolean bucket buffer build cache callback certificate channel class
client cluster code collection column command comment component config configuration connection
constant container content context controller cookie count create credential current customer
data database date default delete deployment description destination development device
dictionary directory display document domain download element email enabled encoding endpoint
environment error event example exception export expression false field file filter folder format
function generate get group handler hash header hidden host http https identifier image import
index information initialize input instance integer interface internal item json key label
language length library license list local location log login manager map master max message
metadata method min model module name namespace network node null number object offset option
order output package page parameter parent parse password path pattern payload permission
placeholder platform plugin port position prefix private process production profile project
property protocol provider proxy public query queue random read record reference region register
remote remove repository request required reset resource response result return role root route
row schema script search secret section secure security select sequence server service session
set setting signature size source standard start state static status storage store stream string
style subject suffix support switch system table tag target task template temporary test text
thread time timeout title token total transaction transform true type undefined unique update
upload url user username utf8 valid value variable vector version view virtual visible volume
warning web width window worker workspace write xml year zone""".encode()


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of the fixed patterns, per kind leftmost and not overlapping."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The (start, end) stretches that sorted ``spans`` cover."""
    stretches: list[tuple[int, int]] = []
    for start, _, end in spans:
        if stretches and start <= stretches[-1][1]:
            stretches[-1] = (stretches[-1][0], max(end, stretches[-1][1]))
        else:
            stretches.append((start, end))
    return stretches


def random_like(token: str) -> str:
    """Random characters, as many as in ``token`` and from the same alphabets; the same on every call."""
    kinds = [string.digits, "abcdef" if re.fullmatch("[^g-z]*", token) else string.ascii_lowercase,
             "ABCDEF" if re.fullmatch("[^G-Z]*", token) else string.ascii_uppercase]
    used = set(token)
    alphabet = "".join(kind for kind in kinds if used & set(kind)) + "".join(sorted(used & set("+/_=~.-")))
    table = (alphabet * 256)[:256].encode()
    return hashlib.shake_256().digest(len(token)).translate(table).decode()


class NoveltyScan:
    """Finds incompressible tokens near sensitive words."""

    def __init__(self, identifiers: bytes = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(level=3, dict_data=primed).compress

    def marginal_bytes(self, before: str, token: str, after: str) -> int:
        """Compressed bytes that ``token`` adds to its surroundings."""
        around = (before + after).lower().encode()
        return len(self._compress(around + token.lower().encode())) - len(self._compress(around))

    def is_novel(self, before: str, token: str, after: str) -> bool:
        """Whether ``token`` compresses no better than a random string of its length would."""
        cost = self.marginal_bytes(before, token, after)
        return (cost >= NOVEL_SHARE * len(token)
                or cost >= NOVEL_SHARE * self.marginal_bytes(before, random_like(token), after))

    def spans(self, text: str, covered: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Novel tokens that overlap no span of ``covered``."""
        # One pass: the next token is looked for only once all sensitive words before it are done.
        found, past, token = [], 0, _TOKEN.search(text)
        blocked = _merged(covered)
        for sensitive in _SENSITIVE.finditer(text):
            last, at = sensitive.end() + REACH_CHARS, max(past, sensitive.end())
            while token:
                start, end = token.span()
                if start < at:
                    token = _TOKEN.search(text, at)
                    continue
                if start > last:
                    break
                past = at = end
                before = bisect_left(blocked, (end,)) - 1
                if before >= 0 and blocked[before][1] > start:
                    continue
                if re.search(r"\d", token[0]) and self.is_novel(
                        text[max(0, start - CONTEXT_CHARS):start], token[0], text[end:end + CONTEXT_CHARS]):
                    found.append((start, 3, end))
                    last = end + REACH_CHARS               # a long key may go on in the next line
        return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets per document: one output row per input row.

    ``n_assign``, ``n_access``, ``n_hex`` and ``n_novel`` count the kinds; ``spans`` lists
    ``kind:start:end`` (code points, end exclusive) by start; ``base_sha256`` is the digest
    of that list without the novel kind.  Null and empty texts have no spans.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        novelty = NoveltyScan()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                base = pattern_spans(text)
                every = sorted(base + novelty.spans(text, base))
                kinds = [kind for _, kind, _ in every]
                rows.append((doc_id, *map(kinds.count, range(4)),
                             hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(every)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "n_novel",
                                              "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, "
              "base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; all columns and rows stay."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        novelty = NoveltyScan()

        def clean(text: str | None) -> str | None:
            if not text:
                return text
            base = pattern_spans(text)
            out, at = [], 0
            for start, _, end in sorted(base + novelty.spans(text, base)):
                if start >= at:
                    out += [text[at:start], mask]
                at = max(at, end)
            return "".join([*out, text[at:]]) if out else text
        return texts.map(clean)

    return docs.withColumn("text", masked("text"))


def document_secrets(spark: SparkSession, data_root: str) -> DataFrame:
    """Secrets of every stored document."""
    return scan_secrets(read_table(spark, data_root, "documents"))
