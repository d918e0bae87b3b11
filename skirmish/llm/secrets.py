"""Finding secrets in texts: known forms, and strings that nothing around them explains.

Known forms are assignments to password-like names, access key ids and long hexadecimal runs.
Beyond them, a long string behind a sensitive word is a candidate. It is compressed with a
zstandard dictionary made of the text around it and of words that identifiers consist of: some
common ones, and those that most documents of the corpus have. The bytes that it adds tell how
new it is. Names, paths and words shrink to references, random strings don't.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.tables import table

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

SENSITIVE = ("auth", "bearer", "credential", "private", "passphrase", "pwd", "signature", "key", "secret", "token", "password", "passwd")
# A sensitive word stands between other characters than letters, or between the humps of a name like secretAccessKey.
BEFORE = r"(?:(?<![A-Za-z])|(?=[A-Z])(?:(?<=[a-z])|(?<=[A-Z])(?=.[a-z])))"
AFTER = r"(?:(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
CANDIDATE = re.compile(rf"{BEFORE}(?i:{'|'.join(SENSITIVE)}){AFTER}[^\n]{{0,40}}?(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{{20,}})", re.A)
IDENTIFIERS = """access action active address admin agent alias alpha amount android apache api app application archive array
async attribute auth author available backend backup base batch binary block boolean branch browser bucket buffer build button
cache call callback certificate channel character check class cleanup client cloud cluster code collection column command common
component config connection constant container content context control controller convert cookie core count create current custom
daemon data database date debug default delete deploy description dev device dictionary directory disable display document domain
download driver dynamic edit element email enable endpoint engine entity environment error event example exception execute export
extension external factory feature field file filter final first folder for form format frontend function gateway generator get
group handler hash header helper home host html http identifier image implementation import index info initialize input insert
instance integer interface internal invalid item iterator java job json key label language last layer layout length library list
listener load local log login long lookup main manager map message method model module name network node number object offset
option order output package page parameter parser password path permission placeholder platform plugin pool prefix private process
production profile project property protocol provider proxy public purposes query queue random read record reference refresh region
register remote replace repository request resource response result return role root route rule run sample schedule schema script
search secret secure select server service session set setting signature size source spring src srv start state static status
storage store stream string style subject submit subscription success suffix summary support system table target task template
temporary test testing text thread time timeout title token tool transaction transfer type unique update upload url user usr util
validate value var variable verify version very view web widget window with worker wrapper write xml your yaml
abcdefghijklmnopqrstuvwxyz 0123456789 xxxxxxxxxxxxxxxxxxxxxxxx 0000000000000000 """
PIECE = re.compile(r"[A-Z]?[a-z]{3,}")  # words of identifiers, split at humps and separators
PIECES = 4000  # words of the corpus that the dictionary holds
HELD = 500_000  # words that a task counts before it hands them on
AROUND = 2000  # characters on either side of a candidate that the dictionary holds
NOVELTY = 0.7  # bytes added per character from which a candidate is reported

KINDS = ("assign", "access", "hex", "novel")
Span = tuple[int, int, int]  # start, position of the kind in KINDS, end


def known_spans(text: str) -> list[Span]:
    """Secrets of known form, ordered by start, then kind."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def common_pieces(docs: DataFrame, most: int = PIECES) -> str:
    """The words of identifiers and prose that most documents (``text``) have, the most frequent last."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"piece": pa.array(list(held), pa.string()), "n": pa.array(list(held.values()), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                held.update({piece.lower() for piece in set(PIECE.findall(text.as_py() or ""))})
                if len(held) >= HELD:
                    yield result()
                    held.clear()
        yield result()

    found = docs.select("text").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return " ".join(r.piece for r in reversed(found.where("n > 1").orderBy(F.desc("n"), "piece").limit(most).collect()))


def plain_words(name: str) -> str:
    """An identifier as the dictionary has it: blanks before humps and for separators."""
    return re.sub(r"[-_/+=]+", " ", re.sub(r"[A-Z](?=[a-z]{2})", lambda m: " " + m[0].lower(), name))


def novelty(text: str, start: int, end: int, pieces: str = "") -> float:
    """Bytes that the string from ``start`` to ``end`` adds to a compressed text, per character."""
    around = f"{pieces} {IDENTIFIERS}{text[max(0, start - AROUND):start]}{text[end:end + AROUND]}"
    known = zstandard.ZstdCompressionDict(around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False)
    lead = text[max(0, start - 40):start]
    size = lambda s: len(packer.compress(s.encode("utf-8", "replace")))
    return (min(size(lead + text[start:end]), size(lead + plain_words(text[start:end]))) - size(lead)) / (end - start)


def novel_spans(text: str, known: list[Span], pieces: str = "") -> list[Span]:
    """Strings behind a sensitive word that don't compress and don't overlap a known secret."""
    lower = text.lower()
    if not any(word in lower for word in SENSITIVE):
        return []
    found, at = [], 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span(1)
        while at < len(known) and known[at][2] <= start and known[at][0] <= start:
            at += 1
        if not any(s < end and e > start for s, _, e in known[max(0, at - 1):at + 3]) and novelty(text, start, end, pieces) >= NOVELTY:
            found.append((start, 3, end))
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; the numbers of findings ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_novel``; ``spans``, the comma-joined ``kind:start:end`` of all of them by start (counted in
    characters, end exclusive); and ``base_sha256``, a checksum of the spans of known form. A
    NULL or empty text has none. Other columns are ignored, repeated rows give equal rows, and an
    empty table gives an empty result.
    """
    pieces = common_pieces(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[], [], [], []]
            sums, spans = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = known_spans(text)
                found = sorted(known + novel_spans(text, known, pieces))
                shown = lambda part: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in part)
                for k, column in enumerate(counts):
                    column.append(sum(s[1] == k for s in found))
                sums.append(hashlib.sha256(shown(known).encode()).hexdigest())
                spans.append(shown(found))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), **{f"n_{k}": pa.array(c, pa.int64()) for k, c in zip(KINDS, counts, strict=True)},
                "base_sha256": pa.array(sums, pa.string()), "spans": pa.array(spans, pa.string())})

    counted = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, {counted}, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in table ``documents``."""
    found = find_secrets(table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel")
