"""GraphML documents read on the executors, in parallel pieces.

Each input row holds one whole GraphML file (``doc_id`` and ``body``). Large
files are not parsed in one piece:

1. **Cut.** The body is cut into pieces of about ``piece_chars`` characters,
   each ending right after a node or an edge, and the pieces are spread over
   partitions by hash. Files that are read by byte ranges come in such pieces
   (see ``sources/files.py``).
2. **Lexical states.** A cut is only safe outside comments and CDATA. Each
   piece computes, for each state it may start in (outside, in a comment, in
   CDATA), the state it ends in; composing these small transition records per
   document (a few per megabyte of input) gives every piece's true start
   state. Pieces that start inside a comment or CDATA are merged with their
   predecessors, so every *block* starts and ends between elements.
3. **Flatten.** A node or an edge may hold a graph of its own, so a block can end
   inside open elements. Where a graph starts, the element around it is closed,
   and where it ends, the rest of that element is opened: every node and edge
   becomes a sibling of all others, at any depth, whatever the piece size.
4. **Parse.** Each block is parsed by Spark's XML reader (``from_xml``),
   which decodes entities and CDATA and keeps values untrimmed. Commented-out
   markup is not an element.
5. **Resolve keys.** Property names come from the file's ``<key>``
   declarations, never from key ids. The per-document key map is joined to
   the blocks on the document and a salt, before their elements are taken
   apart; a file gets one copy of its map per few pieces, so a small file costs
   one row and a huge file's blocks spread over many tasks.

A document is *well formed* when every block parses, its ``<graphml>`` and
``<graph>`` tags nest into one ``<graphml>`` element with any number of graphs,
and it ends with ``</graphml>`` outside any comment. The loader's further rules (ids, required properties,
value types, endpoints, repeats) give ``violations``; any violation rejects
the whole document.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propgraph.schemas import AIRPORT_COLUMNS, KINDS, ROUTE, VERTEX_COLUMNS
from propgraph.session import store_rows

# Default piece size, in characters.
PIECE_CHARS = 1 << 20
# A file's key map is copied once per this many pieces, so its elements spread over that many tasks.
PIECES_PER_KEY_COPY = 8
# Most copies of one file's key map.
KEY_SALT = 1024

_OUT, _COMMENT, _CDATA = 0, 1, 2
# Patterns run over whole pieces. The regex engine skips fast to a pattern's first characters only
# if all of its alternatives share them, so each pattern starts with fixed text or with a look at it.
# A whole comment or CDATA section; the first one to start wins.
_REGION = r"(?s)<!(?:--.*?-->|\[CDATA\[.*?\]\]>)"
_OPENER = r"<!(?:--|\[CDATA\[)"
# The end of a node or an edge: an end tag, or a tag that closes itself.
ELEMENT_END = r"""</(?:node|edge)\s*>|<(?:node|edge)(?=[\s/])(?:[^>"'/]++|"[^"]*"|'[^']*')*+/>"""
# Comments and processing instructions, or a CDATA section (group 1), in which neither counts.
_REMARKS = r"(?s)(?=<[!?])(?:(<!\[CDATA\[.*?\]\]>)|<!--.*?-->|<\?.*?\?>)"
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
# Document skeleton outside elements (group 2): doctype, graphml and graph tags.
_SKELETON = rf"(?s)(?=<(?:!|/?g))(?:(<!\[CDATA\[.*?\]\]>)|(<!DOCTYPE[^>]*>|</?graph(?:ml)?\b{_ATTRIBUTES}>))"
_HEAD_OK = r"(?s)^\x{FEFF}?\s*(<!DOCTYPE[^>]*>)?\s*<graphml[\s>/]"
_TAIL_OK = r"</graphml\s*>\s*$"
# Two hyphens inside a comment, and a declaration after blanks, are not well formed.
_BAD_COMMENT = r"(?s)<!--(?:(?!--).)*+--(?!>)"
_BAD_DECLARATION = r"^\x{FEFF}?\s+<\?xml\s"
# The XML reader drops text that is only blanks, so while it is read, every value that may be blank starts with this mark.
_MARK = "\uf8d0\uf8d1"
_VALUE_START = r"""<data(?:\s(?:[^>"'/]++|"[^"]*"|'[^']*')*+)?>(?![\w+-])"""
# Flat blocks hold only these elements: nodes, edges, and the rest of what surrounds a graph.
_ELEMENT, _REST = "graph-element", "rest"
_FLAT = (
    (r"<!DOCTYPE[^>]*>", ""),
    (rf"<graphml\b{_ATTRIBUTES}>", ""),
    (rf"</graphml\b{_ATTRIBUTES}>", ""),
    (r"""<graph(?:\s(?:[^>"'/]++|"[^"]*"|'[^']*')*+)?/>""", ""),
    (rf"<graph(?:\s{_ATTRIBUTES})?>", f"<opens>1</opens></{_ELEMENT}>"),
    (r"</graph\s*>", f"<{_ELEMENT} kind-of-element='{_REST}'>"),
    *((rf"<{kind}(?=[\s/>])", f"<{_ELEMENT} kind-of-element='{kind}'") for kind in ("node", "edge")),
    *((rf"</{kind}\s*>", f"<ends>{kind}</ends></{_ELEMENT}>") for kind in ("node", "edge")),
    (_VALUE_START, f"$0{_MARK}"),
)

_DATA = T.ArrayType(T.StructType([T.StructField("_key", T.StringType()), T.StructField("_VALUE", T.StringType())]))
_KIND = "_kind-of-element"
_BLOCK_SCHEMA = T.StructType(
    [
        T.StructField(
            _ELEMENT,
            T.ArrayType(
                T.StructType(
                    [
                        *(T.StructField(name, T.StringType()) for name in (_KIND, "_id", "_source", "_target", "opens", "ends")),
                        T.StructField("data", _DATA),
                        T.StructField("key", T.ArrayType(T.StructType([T.StructField(f"_{name}", T.StringType()) for name in ("id", "for", "attr.name", "attr.type")]))),
                        T.StructField(_ELEMENT, T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in (_KIND, "opens")]))),
                    ]
                )
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

_INT_COLUMNS = [name for name, kind in VERTEX_COLUMNS if isinstance(kind, T.IntegerType)]
_DOUBLE_COLUMNS = [name for name, kind in VERTEX_COLUMNS if isinstance(kind, T.DoubleType)]
_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# ------------------------------------------------------------------ pieces
def split_pieces(docs: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Cut every body into pieces ending after element end tags: ``doc_id, piece, text``.

    The body is cut as UTF-8 bytes, so slicing is constant-time at any offset.
    Cut ``k`` is the end of the first end tag inside bytes ``[k * piece_chars,
    (k + 1) * piece_chars)``; a window with none adds no cut. Tags are ASCII,
    so every cut falls between characters. Building the pieces copies each
    body once; the pieces are then spread over partitions by (document, piece).
    """
    c = int(piece_chars)
    if c < 16:
        raise ValueError("piece_chars must be at least 16")
    d = docs.select("doc_id", F.encode("body", "UTF-8").alias("bin"))
    d = d.select("doc_id", "bin", F.length("bin").alias("len"))
    d = d.select("doc_id", "bin", "len", F.greatest(F.lit(1), F.ceil(F.col("len") / F.lit(c)).cast("int")).alias("n"))

    def cut(k: Column) -> Column:
        # One byte per character, so positions in this view are byte offsets.
        window = F.decode(F.substring(F.col("bin"), k * c + 1, c), "ISO-8859-1")
        tag = F.regexp_extract(window, ELEMENT_END, 0)
        return F.when(tag != F.lit(""), k * c + F.instr(window, tag) - 1 + F.length(tag))

    cuts = F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.col("n") - 1, F.lit(1))), lambda k: F.when(k < F.col("n"), cut(k))),
        lambda x: x.isNotNull() & (x > 0) & (x < F.col("len")),
    )
    d = d.select("doc_id", "bin", F.concat(F.array(F.lit(0)), cuts, F.array(F.col("len"))).alias("bounds"))
    # An empty body keeps the bounds [0, 0], so it still makes one (empty) piece.
    d = d.select(
        "doc_id", "bin", F.concat(F.array_sort(F.array_distinct("bounds")), F.array(F.lit(0))).alias("bounds")
    )
    d = d.select("doc_id", "bin", F.slice("bounds", 1, F.greatest(F.size("bounds") - 1, F.lit(2))).alias("bounds"))
    b = F.col("bounds")
    pieces = F.transform(
        F.sequence(F.lit(0), F.size(b) - 2),
        lambda i: F.struct(
            i.alias("piece"),
            F.decode(
                F.substring(F.col("bin"), F.element_at(b, i + 1) + 1, F.element_at(b, i + 2) - F.element_at(b, i + 1)),
                "UTF-8",
            ).alias("text"),
        ),
    )
    out = d.select("doc_id", F.inline(pieces))
    # Parsing is CPU-bound, so spread pieces over every slot however small the input.
    spark = docs.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return out.repartition(n_parts, "doc_id", "piece")


def _end_from_out(text: Column) -> Column:
    opener = F.regexp_extract(F.regexp_replace(text, _REGION, " "), _OPENER, 0)
    # The place in this list is the state: 1 in a comment, 2 in CDATA, 0 if nothing is left open.
    state = F.array_position(F.array(F.lit("<!--"), F.lit("<![CDATA[")), opener).cast("int")
    return F.coalesce(state, F.lit(_OUT))


def _end_from(text: Column, closer: str, state: int) -> Column:
    i = F.instr(text, closer)
    return F.when(i == 0, F.lit(state)).otherwise(_end_from_out(F.substr(text, i + F.lit(len(closer)))))


def piece_transitions(pieces: DataFrame) -> DataFrame:
    """For each piece, its end state when it starts outside, in a comment, or in CDATA.

    The first piece of a document always starts outside and has only that one.
    """
    t = F.col("text")
    later = F.col("piece") > 0
    return pieces.select(
        "doc_id",
        "piece",
        _end_from_out(t).alias("e0"),
        F.when(later, _end_from(t, "-->", _COMMENT)).alias("e1"),
        F.when(later, _end_from(t, "]]>", _CDATA)).alias("e2"),
    )


def piece_states(transitions: DataFrame) -> DataFrame:
    """Compose the transitions of each document in order.

    Returns ``doc_id, piece, start, grp, merge, final, last_grp, n_pieces``:
    the piece's true start state, the block it belongs to (the last piece at or
    before it that starts outside), whether its block has more than one piece,
    the document's end state, its last block and its number of pieces. Only
    the small transition records are grouped per document.
    """
    per_doc = transitions.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "e0", "e1", "e2"))).alias("tr")
    )
    init = F.struct(
        F.lit(_OUT).alias("s"),
        F.lit(0).alias("g"),
        F.array().cast("array<struct<piece:int,start:int,grp:int>>").alias("out"),
    )

    def step(acc: Column, x: Column) -> Column:
        start = acc["s"]
        grp = F.when(start == F.lit(_OUT), x["piece"]).otherwise(acc["g"])
        nxt = F.element_at(F.array(x["e0"], x["e1"], x["e2"]), start + 1)
        rec = F.struct(x["piece"].cast("int").alias("piece"), start.cast("int").alias("start"), grp.cast("int").alias("grp"))
        return F.struct(nxt.alias("s"), grp.alias("g"), F.concat(acc["out"], F.array(rec)).alias("out"))

    folded = per_doc.select("doc_id", F.aggregate("tr", init, step).alias("acc"))
    out = F.col("acc.out")
    # A piece is merged when it starts inside a region, or the next piece does.
    flagged = F.transform(
        out,
        lambda r, i: F.struct(
            r["piece"].alias("piece"),
            r["start"].alias("start"),
            r["grp"].alias("grp"),
            (
                (r["start"] != F.lit(_OUT))
                | F.coalesce(F.try_element_at(out, i + 2)["start"] != F.lit(_OUT), F.lit(False))
            ).alias("merge"),
        ),
    )
    recs = folded.select(
        "doc_id",
        F.col("acc.s").alias("final"),
        F.col("acc.g").alias("last_grp"),
        F.size("acc.out").alias("n_pieces"),
        F.explode(flagged).alias("r"),
    )
    return recs.select(
        "doc_id",
        F.col("r.piece").alias("piece"),
        F.col("r.start").alias("start"),
        F.col("r.grp").alias("grp"),
        F.col("r.merge").alias("merge"),
        "final",
        "last_grp",
        "n_pieces",
    )


def blocks(pieces: DataFrame) -> DataFrame:
    """Element-aligned blocks of every document from its pieces: ``doc_id, block, text, last, final``.

    ``last`` marks the document's last block and ``final`` is the lexical state
    at the document's end (0 when it ends outside any comment or CDATA).
    """
    states = piece_states(piece_transitions(pieces))
    joined = pieces.join(states, ["doc_id", "piece"], "inner")
    single = joined.where(~F.col("merge")).select(
        "doc_id", F.col("piece").alias("block"), "text", "final", "last_grp", "n_pieces"
    )
    merged = (
        joined.where(F.col("merge"))
        .groupBy("doc_id", F.col("grp").alias("block"))
        .agg(
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("piece", "text"))), lambda x: x["text"]), ""
            ).alias("text"),
            F.first("final").alias("final"),
            F.first("last_grp").alias("last_grp"),
            F.first("n_pieces").alias("n_pieces"),
        )
    )
    out = single.unionByName(merged)
    return out.withColumn("last", F.col("block") == F.col("last_grp")).drop("last_grp")


# ------------------------------------------------------------------- parse
def _flattened(clean: Column) -> Column:
    """A block's markup with its nodes and edges side by side; CDATA sections stay as they are."""

    def flat(part: Column) -> Column:
        for pattern, replacement in _FLAT:
            part = F.regexp_replace(part, pattern, replacement)
        return part

    def section(part: Column, i: Column) -> Column:
        # Every part but the first begins inside a CDATA section and has its end, if it ends there.
        end = F.instr(part, "]]>")
        data = F.when(i == 0, 0).when(end == 0, F.length(part)).otherwise(end + 2)
        return F.concat(F.when(i == 0, "").otherwise("<![CDATA["), F.left(part, data), flat(F.substr(part, data + 1)))

    return F.array_join(F.transform(F.split(clean, r"<!\[CDATA\["), section), "")


def _frame(element: Column) -> Column:
    """The tags that a graph's start or end leaves of the element around it; empty for whole elements."""
    before = F.when(element[_KIND] == _REST, F.lit("</g>")).otherwise(F.concat(F.lit("<"), element[_KIND], F.lit(">")))
    end = F.coalesce(F.concat(F.lit("</"), element["ends"], F.lit(">")), F.lit(""))
    after = F.when(element["opens"].isNotNull(), "<g>").otherwise("")
    return F.when((element[_KIND] == _REST) | element["opens"].isNotNull(), F.concat(before, end, after)).otherwise("")


def parse_blocks(block_rows: DataFrame) -> DataFrame:
    """Parse each block with the XML reader, and list its skeleton tags.

    Returns ``doc_id, block, last, final, elements`` (the parsed nodes and edges and
    what surrounds graphs), ``keys`` (the key declarations among them) and the block's checks: ``corrupt``, ``head_ok``,
    ``tail_ok``, ``tags``, its graphml and graph tags in order, and ``frame``, the tags
    of the elements that hold a graph.
    """
    text = F.col("text")
    clean = F.col("clean")
    first = F.when(F.col("block") == 0, f"<{_ELEMENT} kind-of-element='{_REST}'>").otherwise("")
    end = F.when(F.col("last"), f"</{_ELEMENT}>").otherwise("")
    tags = F.regexp_extract_all(clean, F.lit(_SKELETON), 2)
    elements = F.coalesce(F.col("x")[_ELEMENT], F.array())
    misplaced = F.exists(
        elements,
        lambda e: (e["ends"] != e[_KIND]) & (e[_KIND] != _REST)
        | F.exists(F.coalesce(e[_ELEMENT], F.array()), lambda inner: (inner[_KIND] == _REST) | inner["opens"].isNotNull()),
    )
    return (
        block_rows.withColumn("clean", F.regexp_replace(text, _REMARKS, "$1"))
        .withColumn("plain", F.regexp_replace(text, r"(?s)<!\[CDATA\[.*?\]\]>", ""))
        .select(
            "doc_id",
            "block",
            "last",
            "final",
            "n_pieces",
            F.from_xml(F.concat(F.lit("<b>"), first, _flattened(clean), end, F.lit("</b>")), _BLOCK_SCHEMA, _XML_OPTIONS).alias("x"),
            F.filter(tags, lambda t: t.startswith("<graph") | t.startswith("</graph")).alias("tags"),
            (F.col("plain").rlike(_BAD_COMMENT) | F.col("plain").rlike(_BAD_DECLARATION)).alias("bad_remark"),
            F.when(F.col("block") == 0, clean.rlike(_HEAD_OK)).alias("head_ok"),
            F.when(F.col("last"), clean.rlike(_TAIL_OK)).alias("tail_ok"),
        )
        .withColumn("corrupt", F.col("x._corrupt_record").isNotNull() | F.col("x").isNull() | F.col("bad_remark") | F.coalesce(misplaced, F.lit(False)))
        .withColumn("frame", F.array_join(F.transform(elements, _frame), ""))
        .withColumn("keys", F.flatten(F.filter(elements["key"], lambda k: k.isNotNull())))
        .withColumn("elements", elements)
        .drop("bad_remark", "x")
    )


def _dedupe_last(props: Column) -> Column:
    """Keep the last occurrence of each property name, in file order.

    The quadratic pass runs only for the rare element that repeats a property.
    """
    names = props["name"]
    return F.when(F.size(names) == F.size(F.array_distinct(names)), props).otherwise(_last_of_each(props))


def _last_of_each(props: Column) -> Column:
    indexed = F.transform(props, lambda p, i: F.struct(i.alias("i"), p.alias("p")))
    kept = F.filter(
        indexed,
        lambda x: F.forall(
            F.filter(indexed, lambda y: y["i"] > x["i"]), lambda y: y["p"]["name"] != x["p"]["name"]
        ),
    )
    return F.transform(kept, lambda x: x["p"])


class GraphMLScan:
    """The GraphML documents of ``docs`` (``doc_id`` and ``body``), read in parallel pieces.

    Documents that are already in pieces come as ``pieces`` (``doc_id, piece, text``, numbered
    from 0 in order, each ending after a node or an edge); ``docs`` then has their ``bytes``
    instead of their bodies.

    Every attribute is a lazy DataFrame over the same parsed blocks; call
    ``persist`` before deriving several outputs in one job.
    """

    def __init__(self, docs: DataFrame, piece_chars: int = PIECE_CHARS, key_salt: int = KEY_SALT, pieces: DataFrame | None = None):
        self.docs = docs
        self.pieces = pieces
        self.piece_chars = piece_chars
        self.key_salt = key_salt

    def _copies(self) -> Column:
        """Key map copies for a document of ``n_pieces`` pieces: one per few pieces, at least one."""
        n = F.ceil(F.col("n_pieces") / F.lit(PIECES_PER_KEY_COPY))
        return F.least(F.lit(self.key_salt), F.greatest(F.lit(1), n)).cast("int")

    # ------------------------------------------------------------ documents
    @cached_property
    def parsed(self) -> DataFrame:
        if self.pieces is not None:
            return parse_blocks(blocks(self.pieces))
        return parse_blocks(blocks(split_pieces(self.docs.select("doc_id", "body"), self.piece_chars)))

    @cached_property
    def document_checks(self) -> DataFrame:
        """Per document: whether it is well formed."""
        p = self.parsed
        agg = p.groupBy("doc_id").agg(
            F.max(F.col("corrupt").cast("int")).alias("corrupt"),
            F.flatten(F.transform(F.array_sort(F.collect_list(F.when(F.size("tags") > 0, F.struct("block", "tags")))), lambda b: b["tags"])).alias("tags"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("frame") != "", F.struct("block", "frame")))), lambda b: b["frame"]), "").alias("frame"),
            F.max(F.col("head_ok").cast("int")).alias("head_ok"),
            F.max(F.col("tail_ok").cast("int")).alias("tail_ok"),
            F.max("final").alias("final"),
        )
        # The tags alone must nest into one graphml element; the XML reader also checks their attributes.
        skeleton = F.from_xml(F.array_join("tags", ""), "_corrupt_record string, graph array<string>", _XML_OPTIONS)
        frame = F.from_xml(F.concat(F.lit("<b><g>"), F.col("frame"), F.lit("</b>")), "_corrupt_record string", _XML_OPTIONS)
        roots = F.size(F.filter("tags", lambda t: t.rlike(r"^<graphml\b")))
        ok = (
            (F.col("corrupt") == 0) & (roots == 1) & skeleton.isNotNull() & skeleton["_corrupt_record"].isNull()
            & frame.isNotNull() & frame["_corrupt_record"].isNull()
            & (F.col("head_ok") == 1) & (F.col("tail_ok") == 1) & (F.col("final") == F.lit(_OUT))
        )
        docs = self.docs.select("doc_id")
        return docs.join(agg.select("doc_id", F.coalesce(ok, F.lit(False)).alias("well_formed")), "doc_id", "left").select(
            "doc_id", F.coalesce("well_formed", F.lit(False)).alias("well_formed")
        )

    @cached_property
    def well_formed(self) -> DataFrame:
        """Ids of well-formed documents."""
        return self.document_checks.where("well_formed").select("doc_id")

    @cached_property
    def _salted_blocks(self) -> DataFrame:
        """Parsed blocks with a salt, which spreads the blocks of a large document."""
        return self.parsed.withColumn("salt", F.pmod(F.col("block"), self._copies()).cast("int"))

    @cached_property
    def _good_blocks(self) -> DataFrame:
        """Parsed blocks of well-formed documents, kept by a join on (document, salt)."""
        return self._salted_blocks.join(self._salted(self.well_formed), ["doc_id", "salt"], "left_semi")

    @cached_property
    def _doc_copies(self) -> DataFrame:
        """Per document: how many salt values its rows spread over."""
        return self.parsed.groupBy("doc_id").agg(F.first(self._copies()).alias("copies"))

    def _salted(self, docs: DataFrame) -> DataFrame:
        """Rows of documents copied once per salt value of the document, for joins that keep large files spread."""
        return docs.join(self._doc_copies, "doc_id").select(
            *docs.columns, F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("salt")
        )

    # ----------------------------------------------------------------- keys
    @cached_property
    def keys(self) -> DataFrame:
        """Key declarations of well-formed documents: ``doc_id, key_id, for_kind, attr_name, attr_type``."""
        k = self._good_blocks.select("doc_id", F.explode("keys").alias("k"))
        return k.select(
            "doc_id",
            F.col("k._id").alias("key_id"),
            F.col("k._for").alias("for_kind"),
            F.col("k.`_attr.name`").alias("attr_name"),
            F.col("k.`_attr.type`").alias("attr_type"),
        )

    @cached_property
    def _key_maps(self) -> DataFrame:
        """The key map of each well-formed document, NULL if it declares none, copied once per salt value of the document."""
        first = self.keys.where(F.col("key_id").isNotNull()).groupBy("doc_id", "key_id").agg(
            F.min(F.struct("attr_name", "attr_type")).alias("d")
        )
        maps = first.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("key_id", "d"))).alias("km"))
        return self._salted(self.well_formed.distinct().join(maps, "doc_id", "left"))

    # ------------------------------------------------------------- elements
    @cached_property
    def elements(self) -> DataFrame:
        """Every node and edge of well-formed documents with resolved properties.

        Columns: ``doc_id, element, ref, source, target, props`` where
        ``props`` is ``array<struct<name, type, value>>`` in file order.
        """
        # A block meets its key map before it is taken apart, so that no single element is shuffled.
        joined = self._salted_blocks.join(self._key_maps, ["doc_id", "salt"])
        els = joined.select("doc_id", "salt", "km", F.explode("elements").alias("e")).where(F.col("e")[_KIND] != _REST)
        km = F.col("km")
        data = F.filter(F.coalesce(F.col("e.data"), F.array().cast(_DATA)), lambda d: d["_key"].isNotNull())
        declared = F.transform(data, lambda d: F.struct(d["_key"].alias("key"), km[d["_key"]].alias("as"), F.coalesce(d["_VALUE"], F.lit("")).alias("value")))
        props = F.transform(
            declared,
            lambda d: F.struct(
                F.coalesce(d["as"]["attr_name"], d["key"]).alias("name"),
                F.coalesce(d["as"]["attr_type"], F.lit("string")).alias("type"),
                F.when(d["value"].startswith(_MARK), F.substr(d["value"], F.lit(len(_MARK) + 1))).otherwise(d["value"]).alias("value"),
            ),
        )
        return els.select(
            "doc_id", "salt", F.col("e")[_KIND].alias("element"), F.col("e._id").alias("ref"),
            *(F.when(F.col("e")[_KIND] == "edge", F.col(f"e._{end}")).alias(end) for end in ("source", "target")),
            props.alias("props"),
        )

    @cached_property
    def element_maps(self) -> DataFrame:
        """``elements`` with ``props`` as a map, keeping the last value of a repeated property."""
        e = self.elements.withColumn("last", _dedupe_last(F.col("props")))
        pm = F.map_from_arrays("last.name", "last.value")
        return e.select(
            "doc_id", "salt", "element", "ref", "source", "target", pm.alias("props"), F.col("props").alias("plist")
        )

    # ----------------------------------------------------------- violations
    @cached_property
    def violations(self) -> DataFrame:
        """Every break of the loader's rules: ``doc_id, rule, ref``.

        A document that is not well formed has exactly one ``malformed`` row.
        """
        e = self.element_maps

        def has(k: str) -> Column:
            return F.col("props")[k].isNotNull()

        is_node = F.col("element") == F.lit("node")
        is_edge = F.col("element") == F.lit("edge")
        airport = F.col("props")["type"] == F.lit("airport")
        missing_node = ~has("type") | ~has("code") | ~has("desc")
        for c in AIRPORT_COLUMNS:
            missing_node = missing_node | (airport & ~has(c))
        airport = F.coalesce(airport, F.lit(False))
        is_route = F.coalesce(is_edge & (F.col("props")["labelE"] == F.lit(ROUTE)), F.lit(False))
        missing_edge = is_route & ~has("dist")

        def bad_number(p: Column) -> Column:
            # Whatever a file declares, a value that the typed tables hold must fit its column.
            column = (airport & p["name"].isin(*_INT_COLUMNS)) | (is_route & (p["name"] == F.lit("dist")))
            not_whole = ~p["value"].rlike(_INT)
            return (
                (((p["type"] == F.lit("int")) | column) & (not_whole | p["value"].try_cast("int").isNull()))
                | ((p["type"] == F.lit("long")) & (not_whole | p["value"].try_cast("bigint").isNull()))
                | ((p["type"].isin("double", "float") | (airport & p["name"].isin(*_DOUBLE_COLUMNS))) & ~p["value"].rlike(_DECIMAL))
            )

        bad_value = F.exists("plist", bad_number)

        def not_id(c: Column) -> Column:
            return F.coalesce(~c.rlike(_INT) | c.try_cast("bigint").isNull(), F.lit(True))

        bad_id = F.when(is_node, not_id(F.col("ref"))).otherwise(not_id(F.col("source")) | not_id(F.col("target")))
        # The map has each name once.
        repeated_prop = F.size("plist") != F.size("props")
        missing = F.when(is_node, missing_node).when(is_edge, missing_edge).otherwise(F.lit(False))
        broken = {"bad_id": bad_id, "missing": missing, "bad_value": bad_value, "repeated_property": repeated_prop}
        rules = F.array(*(F.when(found, F.lit(rule)) for rule, found in broken.items()))
        # Few elements break a rule; only those get a list of them.
        per_element = e.where(reduce(or_, broken.values())).select("doc_id", F.explode(rules).alias("rule"), "ref").where(F.col("rule").isNotNull())

        def number(c: str) -> Column:
            """An id as the number it is read as: 1, +1 and 01 are one id."""
            return F.when(F.col(c).rlike(_INT), F.coalesce(F.col(c).try_cast("bigint").cast("string"), F.col(c))).otherwise(F.col(c))

        node_refs = e.where(is_node & F.col("ref").isNotNull()).select("doc_id", "ref", number("ref").alias("number"))
        known = node_refs.select("doc_id", "number").distinct()
        edges = e.where(is_edge).select("doc_id", "ref", number("source").alias("source"), number("target").alias("target"))
        src_known = known.select("doc_id", F.col("number").alias("source"), F.lit(True).alias("__s"))
        dst_known = known.select("doc_id", F.col("number").alias("target"), F.lit(True).alias("__t"))
        ends = edges.join(src_known, ["doc_id", "source"], "left").join(dst_known, ["doc_id", "target"], "left")
        undeclared = ends.where(F.col("__s").isNull() | F.col("__t").isNull()).select(
            "doc_id", F.lit("undeclared_endpoint").alias("rule"), "ref"
        )
        repeats = (
            node_refs.groupBy("doc_id", "number")
            .agg(F.array_sort(F.collect_list("ref")).alias("refs"))
            .where(F.size("refs") > 1)
            .select("doc_id", F.lit("repeated_id").alias("rule"), F.explode(F.slice("refs", 2, F.size("refs") - 1)).alias("ref"))
        )
        malformed = self.document_checks.where(~F.col("well_formed")).select(
            "doc_id", F.lit("malformed").alias("rule"), F.lit(None).cast("string").alias("ref")
        )
        return malformed.unionByName(per_element).unionByName(undeclared).unionByName(repeats)

    @cached_property
    def valid(self) -> DataFrame:
        """Ids of documents without any violation."""
        return self.docs.select("doc_id").join(self.violations.select("doc_id"), "doc_id", "left_anti").distinct()

    # -------------------------------------------------------- typed tables
    def _typed_vertices(self, docs: DataFrame) -> DataFrame:
        e = self.element_maps.where(F.col("element") == F.lit("node")).join(
            self._salted(docs), ["doc_id", "salt"], "left_semi"
        )
        p = F.col("props")
        airport = p["type"] == F.lit("airport")
        cols = [F.col("doc_id"), F.col("ref").try_cast("bigint").alias("id")]
        for name, dtype in VERTEX_COLUMNS[1:]:
            if name in ("type", "code", "desc"):
                cols.append(p[name].alias(name))
            elif name in AIRPORT_COLUMNS:
                v = p[name] if isinstance(dtype, T.StringType) else p[name].try_cast(dtype)
                cols.append(F.when(airport, v).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        return e.where(p["type"].isin(*KINDS)).select(*cols)

    def _typed_edges(self, docs: DataFrame) -> DataFrame:
        e = self.element_maps.where(F.col("element") == F.lit("edge")).join(
            self._salted(docs), ["doc_id", "salt"], "left_semi"
        )
        p = F.col("props")
        label = F.coalesce(p["labelE"], F.lit("edge"))
        return e.select(
            "doc_id",
            F.col("source").try_cast("bigint").alias("src"),
            F.col("target").try_cast("bigint").alias("dst"),
            label.alias("label"),
            F.when(label == F.lit(ROUTE), p["dist"].try_cast("int")).alias("dist"),
        )

    @cached_property
    def vertices(self) -> DataFrame:
        """Typed vertex table of the valid documents, with the per-kind projection."""
        return self._typed_vertices(self.valid)

    @cached_property
    def edges(self) -> DataFrame:
        """Typed edge table of the valid documents; ``dist`` only on routes."""
        return self._typed_edges(self.valid)

    # ------------------------------------------------------------ summaries
    @cached_property
    def element_counts(self) -> DataFrame:
        """Per well-formed document: ``nodes``, ``edges`` and ``bytes`` (UTF-8 length of the body)."""
        def count(kind: str) -> Column:
            return F.sum(F.size(F.filter("elements", lambda e: e[_KIND] == kind)).cast("bigint"))

        p = self._good_blocks.groupBy("doc_id").agg(count("node").alias("nodes"), count("edge").alias("edges"))
        size = F.octet_length("body") if self.pieces is None else F.col("bytes")
        sizes = self.docs.select("doc_id", size.cast("bigint").alias("bytes"))
        return p.join(sizes, "doc_id").select("doc_id", "nodes", "edges", "bytes")

    _STAGES = {
        "parsed": ("parsed", "document_checks"),
        "elements": ("parsed", "document_checks", "element_maps"),
        "full": ("parsed", "document_checks", "element_maps", "violations", "valid"),
    }

    def materialize(self, upto: str = "full") -> GraphMLScan:
        """Store the scan's intermediate tables, compressed, in the shared checkpoint folder.

        ``upto`` is ``parsed`` (blocks and document checks), ``elements``
        (also the resolved elements) or ``full`` (also the violations and the
        valid documents). Jobs that derive several outputs call this once:
        every output then reads the stored rows instead of parsing again, and
        a lost executor never sends the job back to the raw documents.
        """
        done = self.__dict__.setdefault("_done", set())
        for name in self._STAGES[upto]:
            if name not in done:
                self.__dict__[name] = store_rows(getattr(self, name), "graphml")
                done.add(name)
        return self
