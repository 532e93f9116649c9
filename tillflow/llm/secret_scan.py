"""Finding secrets, also inside encoded layers of a text.

Credentials leak in plain text, but also inside escaped URLs, escaped strings,
base64 blobs and compressed payloads. A worklist unwraps each encoded passage
into a new layer, scans that layer and looks for further encodings in it, until
nothing new appears. Every find is mapped back to the passage of the original
text that holds it.

Texts are scanned in Arrow batches where they are read; nothing is shuffled.

* NULL counts as an empty text; empty texts have no finds.
* A layer seen before in the same text (a cycle) is not opened again at the same place.
* Base64 may be wrapped over lines and may follow other characters of its alphabet, as in a path.
* A compressed layer of more than ``MAX_LAYER_BYTES`` is scanned in overlapping blocks, and counted in ``n_oversized``.
* Repeated rows are scanned alike, each on its own; further columns of the input are left out.
"""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import only
from tillflow.sources.tables import read_table

#: The kinds of secrets, in the order in which finds at one place are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE, MIN_ACCESS = 8, 16

#: Encoded passages. Escapes are single characters; runs of them with text between decode as one layer.
PERCENT = re.compile(r"(?<![!-~])[!-~]*%[0-9A-Fa-f]{2}[!-~]*")
ESCAPED = re.compile(r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#x[0-9A-Fa-f]{1,6};")
#: Base64, with the lines below it that hold nothing else.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++(?==*[ \t]*(?:\r?\n|\Z)))*={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
#: Where compressed data may start in base64: at the front, after a separator, or with the mark of gzip.
STARTS = re.compile(r"^|(?<=[+/])|(?=H4sI)")
#: No secret, and no encoding of one, is shorter than this.
TEXT = re.compile(rb"[\t\n\r\x20-\x7E]{14}")
MAX_LAYER_BYTES = 64 << 20
#: What a block of a larger layer repeats of the one before.
OVERLAP_BYTES = 1 << 20

Span = tuple[str, int, int]


def plain_finds(text: str) -> list[Span]:
    """Kind, start and end (in code points) of each secret written out in ``text``."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


def _inflated(data: memoryview) -> Iterator[bytes]:
    """The content of gzip or zlib data, in overlapping blocks; nothing for other data."""
    if data[:2] != b"\x1f\x8b" and (len(data) < 2 or data[0] & 15 != 8 or (data[0] << 8 | data[1]) % 31):
        return
    engine, before = zlib.decompressobj(47), b""
    while len(data):
        try:
            out = engine.decompress(data, MAX_LAYER_BYTES)
            data = engine.unconsumed_tail
            if not data:
                out += engine.flush()
        except zlib.error:
            return
        if out:
            yield before + out
        before = out[-OVERLAP_BYTES:]


def _unescape(match: re.Match) -> str:
    code = match[0]
    value = int(code[3:-1], 16) if code.startswith("&#x") else int(code[2:-1]) if code[0] == "&" else int(code[2:], 16)
    return chr(value) if value < 0x110000 and not 0xD800 <= value < 0xE000 else code


def _decoded(code: str) -> list[bytes]:
    """What base64 spells if it starts at its first, second, third or fourth character."""
    out = []
    for skip in range(4):
        part = code[skip:]
        if len(part) % 4 == 1:
            part = part[:-1]  # six bits make no byte
        out.append(binascii.a2b_base64(part + "=" * (-len(part) % 4)))
    return out


def _base64_layers(passage: re.Match) -> Iterator[tuple[str | None, list[tuple[int, int]] | tuple[int, int]]]:
    """The layers in one passage of base64, each with the lines that it comes from."""
    lines = [(m[0].rstrip("="), (passage.start() + m.start(), passage.start() + m.end()))
             for m in BASE64_LINE.finditer(passage[0])]
    code = "".join(line for line, _ in lines).replace("-", "+").replace("_", "/")
    if code.isalpha() and (code.islower() or code[1:].islower()):
        return  # a long word
    decoded = _decoded(code)
    line_of = [span for line, span in lines for _ in line] if len(lines) > 1 else []
    for skip, data in enumerate(decoded):
        if TEXT.search(data):
            # Three bytes come from four characters.
            yield data.decode("latin-1"), [
                (line_of[skip + i * 4 // 3][0], line_of[skip + (i * 4 + 3) // 3][1]) for i in range(len(data))
            ] if line_of else passage.span()
    for m in STARTS.finditer(code):
        whole = (line_of[m.start()][0], passage.end()) if line_of and m.start() < len(code) else passage.span()
        for number, block in enumerate(_inflated(memoryview(decoded[m.start() % 4])[m.start() // 4 * 3:])):
            if number == 1:
                yield None, whole
            yield block.decode("latin-1"), whole


def _layers(text: str, whole: bool) -> Iterator[tuple[str | None, list[tuple[int, int]] | tuple[int, int]]]:
    """Decoded layers of ``text``, with the original place of each character or of the whole layer.

    The places of single characters are left out where ``text`` has but one place
    as a ``whole``. A layer of None says that the one at its place is oversized.
    """
    if whole and ("\\" in text or "&#" in text):
        yield ESCAPED.sub(_unescape, text), (0, len(text))
    elif "\\" in text or "&#" in text:
        out, places, last = [], [], 0
        for m in ESCAPED.finditer(text):
            out += [text[last:m.start()], _unescape(m)]
            places += [(i, i + 1) for i in range(last, m.start())] + [(m.start(), m.end())] * len(out[-1])
            last = m.end()
        if last:
            yield "".join(out) + text[last:], places + [(i, i + 1) for i in range(last, len(text))]
    if "%" in text:
        for m in PERCENT.finditer(text):
            yield unquote_to_bytes(m[0]).decode("utf-8", "replace"), m.span()
    for m in BASE64.finditer(text):
        yield from _base64_layers(m)


def find_secrets(text: str) -> tuple[list[Span], list[Span], int]:
    """Plain finds, all finds with those of decoded layers, and the number of oversized layers."""
    order = {kind: k for k, kind in enumerate(KINDS)}
    plain = sorted(plain_finds(text), key=lambda s: (s[1], order[s[0]]))
    found, oversized = set(plain), 0

    def mark(layer: str, first: int, last: int) -> tuple[bytes, int, int]:
        return blake2b(layer.encode("utf-8", "surrogatepass"), digest_size=16).digest(), first, last

    # The innermost layer comes first, so that only one large layer of each depth is held.
    work, seen = [(_layers(text, False), None)], {mark(text, 0, len(text))}
    while work:
        layers, places = work[-1]
        inner, at = next(layers, (None, None))
        if at is None:
            work.pop()
            continue
        if inner is None:
            oversized += 1
            continue

        def original(start: int, end: int) -> tuple[int, int]:
            if places is None:
                return start, end
            if isinstance(places, tuple):
                return places
            return places[start][0], places[end - 1][1]

        whole = isinstance(at, tuple) or isinstance(places, tuple)
        mapped = original(*at) if isinstance(at, tuple) else places if whole else [original(*place) for place in at]
        known = mark(inner, *(mapped if whole else (mapped[0][0], mapped[-1][1])))
        if known in seen:
            continue
        seen.add(known)
        work.append((_layers(inner, whole), mapped))
        for kind, start, end in plain_finds(inner):
            found.add((kind, *mapped) if whole else (kind, mapped[start][0], mapped[end - 1][1]))
    return plain, sorted(found, key=lambda s: (s[1], order[s[0]], s[2])), oversized


_SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"


def scan_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``plain`` and ``spans`` (arrays of kind, start and end) and ``n_oversized`` for every row."""
    rows = only(documents, {"doc_id": key, "text": text})
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed(spans: list[Span]) -> list[dict]:
            return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]

        for batch in batches:
            found = [find_secrets(value.as_py() or "") for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([listed(f[0]) for f in found], span),
                 pa.array([listed(f[1]) for f in found], span), pa.array([f[2] for f in found], pa.int64())],
                names=["doc_id", "plain", "spans", "n_oversized"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, plain {_SPAN}, spans {_SPAN}, n_oversized bigint")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, plain and encoded."""
    found = scan_documents(read_table(spark, folder, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("plain"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"), "n_oversized")
