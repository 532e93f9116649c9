"""Split XML documents into records: the one step that runs Python on executors.

Spark's built-in XML support (``from_xml`` and the ``xml`` source) cannot report
namespace URIs, source line numbers or a declared DOCTYPE, and it keeps the last
of repeated elements where receipts need the first. This module parses each
document once with the standard library's expat parser inside ``mapInArrow`` and
returns plain nested rows; all field mapping, typing and loading is then done by
Spark column expressions on those rows.

Output of :func:`split_documents` per input document:

* one *file row* (``tx_index`` NULL) with the document status, its declared
  encoding, the number of records and items, and ``item_rows``, the rows the
  file gives when every record is repeated per item (once if it has none), and
* one *record row* per record element (a direct child of the root whose step
  equals ``record_step``), emitted only when the whole document is well formed.

A record row carries ``rows_before`` (``item_rows`` of the records before it in
the file), ``fields`` (the texts named by :class:`Field` specifications) and
``items`` (elements whose path from the record equals ``item_path``, each with
the texts of its own). Only the named texts are kept, so a file takes little more
memory than these. Paths are written with the prefixes of ``prefixes`` (URI to
prefix), so a mapping can say ``x:RetailTransaction/x:Total`` whatever prefixes a
file declares.
"""

from __future__ import annotations

import re
import sys
import xml.parsers.expat as expat
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Encodings expat decodes by itself; other declared encodings are transcoded to UTF-8 first.
_EXPAT_ENCODINGS = {"UTF-8", "UTF-16", "UTF-16LE", "UTF-16BE", "ISO-8859-1", "US-ASCII"}
_DECL_ENCODING = re.compile(rb"^\s*<\?xml[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._\-]+)[\"']")
_DOCTYPE = re.compile(rb"(?:\s+|<\?.*?\?>|<!--.*?-->)*+<!DOCTYPE", re.DOTALL)
_UTF8_BOM = b"\xef\xbb\xbf"

ELEMENT_TYPE = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("ns", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
])

FILE_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("item_total", T.LongType()),
    T.StructField("empty_records", T.LongType()),
    T.StructField("item_rows", T.LongType()),
]
RECORD_FIELDS = [
    T.StructField("rows_before", T.LongType()),
    T.StructField("tx_index", T.LongType()),
    T.StructField("tx_linenum", T.LongType()),
]


class Field(NamedTuple):
    """A text to read: that of the first element at ``path`` up to its first child, or of its ``attribute``.

    With ``where`` (attribute, value) only elements with that attribute count. With
    ``children`` the value is '1' if the element has children and '0' if not.
    An element that is there without the text gives an empty one, a missing element
    NULL. A step may end in ``[1]`` for the first such element of the record or
    item alone, or in ``[>1]`` for those after it; ``children`` needs the first.
    """

    path: str
    attribute: str | None = None
    where: tuple[str, str] | None = None
    children: bool = False


class _Doctype(Exception):
    pass


class _Frame:
    __slots__ = ("node", "rel", "item", "item_rel", "text", "open_text", "nchild")

    def __init__(self, node, rel, item, item_rel):
        self.node = node
        self.rel = rel
        self.item = item
        self.item_rel = item_rel
        self.text = []
        self.open_text = True
        self.nchild = 0


def declared_encoding(content: bytes) -> str | None:
    """Encoding named in the XML declaration, upper-cased, or None."""
    start = len(_UTF8_BOM) if content.startswith(_UTF8_BOM) else 0
    m = _DECL_ENCODING.match(content[start:content.find(b"?>", start) + 2])
    return m.group(1).decode("ascii").upper() if m else None


def declares_doctype(content: bytes) -> bool:
    """Whether a DOCTYPE stands before the first element, outside comments and instructions."""
    return _DOCTYPE.match(content.removeprefix(_UTF8_BOM)) is not None


def _run(content: bytes, handlers) -> tuple[str, str | None, str | None]:
    """Parse one document with the handlers that ``handlers`` sets on its parser: (status, encoding, detail)."""
    if content is None or len(content) == 0:
        return "empty", None, None
    declared = declared_encoding(content)
    encoding = declared or "UTF-8"
    data = content
    override = None
    if declared and declared not in _EXPAT_ENCODINGS:
        try:
            text = content.decode(declared.lower())
        except (LookupError, UnicodeDecodeError) as exc:
            if declares_doctype(content):
                return "doctype", encoding, "DOCTYPE declared"
            return "not_well_formed", encoding, f"cannot decode as {declared}: {exc}"
        data = text.encode("utf-8")
        override = "UTF-8"

    parser = expat.ParserCreate(encoding=override, namespace_separator=" ")
    parser.buffer_text = True
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    seen_encoding = []

    def on_doctype(*_args):
        raise _Doctype()

    def on_xml_decl(_version, enc, _standalone):
        if enc:
            seen_encoding.append(enc.upper())

    parser.StartDoctypeDeclHandler = on_doctype
    parser.XmlDeclHandler = on_xml_decl
    handlers(parser)
    try:
        parser.Parse(data, True)
    except _Doctype:
        return "doctype", encoding, "DOCTYPE declared"
    except expat.ExpatError as exc:
        if declares_doctype(content):
            return "doctype", encoding, "DOCTYPE declared"
        return "not_well_formed", encoding, str(exc)
    if seen_encoding and override is None:
        encoding = seen_encoding[0]
    return "ok", encoding, None


def scan_document(content: bytes, record_step: str, item_path: str, prefixes: dict[str, str]):
    """Parse one document with all its elements. Returns (status, encoding, detail, records)."""
    parser = None
    records: list[dict] = []
    stack: list[_Frame] = []
    counter = [0]

    def step_name(name: str) -> tuple[str | None, str, str]:
        uri, sep, local = name.rpartition(" ")
        if not sep:
            return None, name, name
        prefix = prefixes.get(uri)
        return uri, local, (f"{prefix}:{local}" if prefix else f"{{{uri}}}{local}")

    def on_start(name, attrs):
        counter[0] += 1
        idx = counter[0]
        line = parser.CurrentLineNumber
        uri, local, step = step_name(name)
        parent = stack[-1] if stack else None
        if parent is not None:
            parent.open_text = False
            parent.nchild += 1
        depth = len(stack)
        frame_node = None
        rel = None
        item = None
        item_rel = None
        if depth == 1 and step == record_step:
            rec = {
                "tx_index": len(records) + 1, "tx_idx": idx, "tx_linenum": line,
                "tx_ns": uri, "tx_tag": local, "tx_attrs": attrs, "nodes": [], "items": [],
                "_frame": None,
            }
            records.append(rec)
            rel = ""
            frame_node = rec
        elif parent is not None and parent.rel is not None:
            rec = records[-1]
            rel = step if parent.rel == "" else f"{parent.rel}/{step}"
            if parent.item is None and rel == item_path:
                item = {
                    "index": len(rec["items"]) + 1, "idx": idx, "ns": uri, "tag": local,
                    "attrs": attrs, "line": line, "nchild": 0, "nodes": [],
                }
                rec["items"].append(item)
                item_rel = ""
                frame_node = item
            else:
                item = parent.item
                if item is not None:
                    item_rel = step if parent.item_rel == "" else f"{parent.item_rel}/{step}"
                node = {
                    "idx": idx, "parent": parent.node["idx"] if "idx" in parent.node else parent.node["tx_idx"],
                    "ns": uri, "tag": local, "path": item_rel if item is not None else rel,
                    "attrs": attrs, "text": None, "line": line, "nchild": 0,
                }
                (item["nodes"] if item is not None else rec["nodes"]).append(node)
                frame_node = node
        stack.append(_Frame(frame_node, rel, item, item_rel))

    def on_end(_name):
        frame = stack.pop()
        node = frame.node
        if node is None:
            return
        if "nchild" in node:
            node["nchild"] = frame.nchild
        if "text" in node:
            text = "".join(frame.text)
            node["text"] = text if text else None

    def on_chars(data_):
        if stack:
            frame = stack[-1]
            if frame.open_text and frame.node is not None:
                frame.text.append(data_)

    def on_other(*_args):
        if stack:
            stack[-1].open_text = False

    def handlers(made):
        nonlocal parser
        parser = made
        parser.StartElementHandler = on_start
        parser.EndElementHandler = on_end
        parser.CharacterDataHandler = on_chars
        parser.CommentHandler = on_other
        parser.ProcessingInstructionHandler = on_other

    status, encoding, detail = _run(content, handlers)
    if status != "ok":
        return status, encoding, detail, []
    for rec in records:
        rec.pop("_frame", None)
    return status, encoding, None, records


class _Step:
    """What to do at an element: the steps below it, and the texts to read from it."""

    __slots__ = ("steps", "later", "reads", "has", "begins", "in_item")

    def __init__(self, in_item: bool):
        self.steps: dict[str, _Step] = {}
        self.later: _Step | None = None
        self.reads: list[tuple[int, str | None, tuple[str, str] | None]] = []
        self.has: int | None = None
        self.begins = False
        self.in_item = in_item


def _steps(fields: list[tuple[list[str], int, Field | None]], in_item: bool, item: _Step | None = None) -> _Step:
    """The steps of ``fields`` (path, place, field); the path without a field leads to ``item``."""
    step, below = _Step(in_item), {}
    for path, place, field in fields:
        if path:
            below.setdefault(path[0].partition("[")[0], []).append((path, place, field))
        elif field is None:
            return item
        elif field.children:
            step.has = place
        else:
            step.reads.append((place, field.attribute, field.where))
    for name, inside in below.items():
        first, later = ([(path[1:], place, field) for path, place, field in inside if path[0][len(name):] in ("", mark)]
                        for mark in ("[1]", "[>1]"))
        step.steps[name] = _steps(first, in_item, item)
        if any(path[0] != name for path, _, _ in inside):
            step.steps[name].later = _steps(later, in_item, item)
    return step


def document_steps(record_step: str, item_path: str, prefixes: Mapping[str, str], record_fields: Mapping[str, Field],
                   item_fields: Mapping[str, Field]) -> _Step:
    """The steps from a document's root to every field."""
    uris = {prefix: uri for uri, prefix in prefixes.items()}

    def names(path: str) -> list[str]:
        parts = [step.rpartition(":") for step in path.split("/") if step]
        return [f"{uris[prefix]} {local}" if colon else local for prefix, colon, local in parts]

    def placed(fields: Mapping[str, Field]) -> list[tuple[list[str], int, Field | None]]:
        return [(names(field.path), place, field) for place, field in enumerate(fields.values())]

    item = _steps(placed(item_fields), True)
    record = _steps(placed(record_fields) + ([(names(item_path), 0, None)] if item_path else []), False, item)
    item.begins = record.begins = True
    root = _Step(False)
    root.steps[names(record_step)[0]] = record
    return root


def read_fields(content: bytes, root: _Step, n_record: int, n_item: int, take: Callable[[list], None] | None = None,
                rows_at_once: int = 0):
    """Parse one document for its fields alone. Returns (status, encoding, detail, records).

    A record is (line, texts, items), an item (line, texts). With ``take``, records
    are handed to it whenever they and their items come to ``rows_at_once``, and only
    the rest are returned. Whether the document is well formed shows later.
    """
    nothing: dict[str, _Step] = {}
    records: list[tuple[int, list[str | None], list]] = []
    steps = nothing
    stack: list[dict[str, _Step]] = []
    record: list[str | None] = []
    item: list[str | None] = []
    # The open element's row, the places in it that take its text, and that which tells of its first child.
    row: list[str | None] = []
    waiting: tuple[int, ...] = ()
    childless: int | None = None
    parts: list[str] = []
    met: dict[_Step, list] = {}
    rows = 0
    parser = None

    def text_ends(*_args):
        nonlocal waiting
        text = "".join(parts)
        for place in waiting:
            row[place] = text
        waiting = ()

    def on_root(_name, _attrs):
        nonlocal steps
        stack.append(steps)
        steps = root.steps
        parser.StartElementHandler = on_start

    def on_start(name, attrs):
        nonlocal steps, record, item, row, waiting, childless, rows
        if waiting:
            text_ends()
        if childless is not None:
            row[childless] = "1"
            childless = None
        parts.clear()
        stack.append(steps)
        step = steps.get(name)
        if step is None:
            steps = nothing
            return
        if step.begins:
            if step.in_item:
                item = [None] * n_item
                records[-1][2].append((parser.CurrentLineNumber, item))
            else:
                if take and records:
                    rows += 1 + len(records[-1][2])
                    if rows >= rows_at_once:
                        take(records)
                        records.clear()
                        rows = 0
                record = [None] * n_record
                records.append((parser.CurrentLineNumber, record, []))
        row = item if step.in_item else record
        if step.later is not None:
            if met.get(step) is row:
                step = step.later
            else:
                met[step] = row
        steps = step.steps
        if step.has is not None:
            childless = step.has
            row[childless] = "0"
        for place, attribute, where in step.reads:
            if row[place] is None and (where is None or attrs.get(where[0]) == where[1]):
                if attribute is None:
                    row[place] = ""
                    waiting += (place,)
                else:
                    row[place] = attrs.get(attribute, "")

    def on_end(_name):
        nonlocal steps, waiting, childless
        if waiting:
            text = "".join(parts)
            for place in waiting:
                row[place] = text
            waiting = ()
        childless = None
        steps = stack.pop()

    def handlers(made):
        nonlocal parser
        parser = made
        parser.StartElementHandler = on_root
        parser.EndElementHandler = on_end
        parser.CharacterDataHandler = parts.append
        parser.CommentHandler = text_ends
        parser.ProcessingInstructionHandler = text_ends

    status, encoding, detail = _run(content, handlers)
    parser = None  # it and its handlers refer to each other, which would keep them until a full garbage collection
    return status, encoding, detail, records if status == "ok" else []


def _elements(record: dict) -> list[dict]:
    """The record's element and all inside it."""
    own = {"idx": record["tx_idx"], "ns": record["tx_ns"], "tag": record["tx_tag"], "attrs": record["tx_attrs"]}
    inside = [*record["nodes"], *record["items"], *[node for item in record["items"] for node in item["nodes"]]]
    return [{"idx": e["idx"], "ns": e["ns"], "tag": e["tag"], "attrs": list(e["attrs"].items())} for e in [own, *inside]]


def _texts(rows: list[list[str | None]], fields: list[pa.Field]) -> list[pa.Array]:
    columns = zip(*rows) if rows else [()] * len(fields)
    return [pa.array(column, pa.string()) for column in columns]


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows of (plain values, texts, items, further values) as Arrow columns."""
    n_plain = len(rows[0][0])
    arrays = [pa.array([row[0][k] for row in rows], schema.field(k).type) for k in range(n_plain)]
    fields, items = schema.field("fields").type, schema.field("items").type
    texts = _texts([row[1] for row in rows], [*fields])
    arrays.append(pa.StructArray.from_arrays(texts, fields=[*fields]))
    flat = [item for row in rows for item in row[2]]
    ends = [0]
    for row in rows:
        ends.append(ends[-1] + len(row[2]))
    own = [*items.value_type]
    places = pa.array([k for row in rows for k in range(1, len(row[2]) + 1)], pa.int64())
    lines = pa.array([line for line, _ in flat], pa.int64())
    inner = pa.StructArray.from_arrays([places, lines, *_texts([values for _, values in flat], own[2:])], fields=own)
    arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), inner, type=items))
    arrays += [pa.array([row[3][k] for row in rows], schema.field(n_plain + 2 + k).type) for k in range(len(rows[0][3]))]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _parse_batches(batches: Iterator[pa.RecordBatch], carry: list[str], content_col: str, root: _Step, n_record: int,
                   n_item: int, elements: tuple | None, out_schema: pa.Schema,
                   rows_per_batch: int) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    held = 0
    none = [None] * n_record

    def record_rows(records: list) -> Iterator[tuple]:
        """The rows of the open file's next records."""
        for line, texts, items in records:
            inside = (_elements(whole[counts[0]]),) if elements else ()
            yield (*base, "ok", None, None, None, None, None, None, counts[3], counts[0] + 1, line), texts, items, inside
            counts[0] += 1
            counts[1] += len(items)
            counts[2] += not items
            counts[3] += max(1, len(items))

    def take(records: list) -> None:
        full.append(_record_batch([*record_rows(records)], out_schema))

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in carry]
        contents = batch.column(content_col)
        for i in range(batch.num_rows):
            raw = contents[i].as_py()
            base = tuple(column[i] for column in columns)
            # Records, items, records without items, and rows of the file so far.
            counts = [0, 0, 0, 0]
            # A large file's records wait as Arrow columns, which take a fraction of their memory as Python objects.
            full: list[pa.RecordBatch] = []
            whole = scan_document(raw, *elements)[3] if elements else None
            status, encoding, detail, records = read_fields(raw, root, n_record, n_item, None if elements else take, rows_per_batch)
            if status == "ok":
                yield from full
            out += record_rows(records)
            out.append(((*base, status, encoding, detail, *(counts if status == "ok" else [None] * 4), None, None, None),
                        none, (), (None,) if elements else ()))
            held += len(records) + sum(len(items) for _, _, items in records)
            if held >= rows_per_batch:
                yield _record_batch(out, out_schema)
                out, held = [], 0
    if out:
        yield _record_batch(out, out_schema)


def split_documents(docs: DataFrame, *, record_step: str, item_path: str, prefixes: dict[str, str],
                    record_fields: Mapping[str, Field], item_fields: Mapping[str, Field], elements: bool = False,
                    content_col: str = "content", rows_per_batch: int = 4096) -> DataFrame:
    """Parse ``content`` of every row; other columns are carried to every output row.

    With ``elements`` records also list all elements inside them.
    """
    carry = [f for f in docs.schema.fields if f.name != content_col]
    texts, own = ([T.StructField(name, T.StringType()) for name in fields] for fields in (record_fields, item_fields))
    item_type = T.StructType([T.StructField("index", T.LongType()), T.StructField("line", T.LongType()), *own])
    out_type = T.StructType([
        *carry, *FILE_FIELDS, *RECORD_FIELDS, T.StructField("fields", T.StructType(texts)),
        T.StructField("items", T.ArrayType(item_type)),
        *([T.StructField("elements", T.ArrayType(ELEMENT_TYPE))] if elements else [])])
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(out_type)
    # This module needs only the standard library and pyarrow, so it is shipped to
    # the Python workers by value and the package need not be installed there.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    carry_names = [f.name for f in carry]
    root = document_steps(record_step, item_path, prefixes, record_fields, item_fields)
    n_record, n_item = len(record_fields), len(item_fields)
    scanned = (record_step, item_path, prefixes) if elements else None

    def run(batches):
        return _parse_batches(batches, carry_names, content_col, root, n_record, n_item, scanned, arrow_schema,
                              rows_per_batch)

    return docs.mapInArrow(run, out_type)
