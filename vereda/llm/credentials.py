"""Secret scans that tell live-looking credentials from copied examples.

Every text is searched for strings that look like secrets.  Their hashes are
then counted over the whole corpus by distinct documents and distinct owners: a
string that many owners hold was copied from a manual or a template, one that a
single owner holds may be live.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.llm.texts import row_key, stored
from vereda.sources.tables import read_table

#: Kinds of spans in their order at the same place.  The last has no telling form and counts only if it looks live.
KINDS = ("assign", "access", "hex", "key", "mixed")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Every access key, hash and mixed string lies within one such run.
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIXED = re.compile(r"(?=[^0-9]*[0-9])(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])[A-Za-z0-9+/_-]{24,}")
KEY_HEAD = "PRIVATE KEY-----"
KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+")

SPAN = pa.struct([("at", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("secret", pa.string())])


def spans(text: str) -> list[tuple[int, int, int, str]]:
    """All candidates of a text in order: start, number of the kind, end, and a hash of the secret part."""
    found = []

    def add(kind: int, start: int, end: int, secret: str) -> None:
        found.append((start, kind, end, sha256(secret.encode()).hexdigest()))

    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                add(0, *m.span(), m[2])
    for run in RUN.finditer(text):
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            for m in pattern.finditer(text, *run.span()):
                add(kind, *m.span(), m[0])
    if KEY_HEAD in text:
        for m in KEY.finditer(text):
            add(3, *m.span(), m[0])
    taken = sorted((start, end) for start, _, end, _ in found)
    for run in RUN.finditer(text) if len(text) >= 24 else ():
        if run.end() - run.start() >= 24 and (m := MIXED.fullmatch(run[0])):
            if not any(start < run.end() and run.start() < end for start, end in taken):
                add(4, *run.span(), m[0])
    return sorted(found)


def with_secrets(docs: DataFrame, owner: str = "source", max_owners: int = 1) -> DataFrame:
    """Add ``secrets`` to the rows of ``docs``: the spans found in ``text``, in order.

    Each has ``at`` and ``end`` in code points (``end`` exclusive), ``kind``,
    the hash ``secret``, the ``documents`` and ``owners`` (values of the column
    ``owner``; null is one) that hold the same secret anywhere, and ``live``, true
    if no more than ``max_owners`` do.  Strings without a telling name or form
    (``mixed``) are only reported if they look live.  A null or empty text has no spans;
    repeated rows count as documents of their own.  An input column ``secrets``
    is replaced.
    """

    @F.arrow_udf("array<struct<at int, kind int, end int, secret string>>")
    def search(texts: pa.Array) -> pa.Array:
        names = ("at", "kind", "end", "secret")
        return pa.array([[dict(zip(names, s)) for s in spans(t.as_py() or "")] for t in texts], pa.list_(SPAN))

    key = row_key(F.col("doc_id"), F.col("text"))
    seen = docs.select(key.alias("key"), F.col(owner).alias("owner"), search("text").alias("spans")).where("size(spans) > 0")
    seen = stored(seen.select("key", "owner", F.explode("spans").alias("span")).select("key", "owner", "span.*"), "secret-spans")
    held = seen.groupBy("secret", "owner").agg(F.count_distinct("key").alias("documents"))
    held = stored(held.groupBy("secret").agg(F.sum("documents").alias("documents"), F.count("*").alias("owners")), "secret-owners")
    live = F.col("owners") <= max_owners
    kind = F.get(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("at", F.col("kind").alias("rank"), "end", kind.alias("kind"), "secret", "documents", "owners", live.alias("live"))
    judged = seen.join(held, "secret").where((F.col("kind") != KINDS.index("mixed")) | live)
    judged = judged.groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("secrets"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).join(judged, "key", "left")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "secrets"]
    return rows.select(*kept, F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)).alias("secrets"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many secrets of each plain kind it holds, where, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    rows = with_secrets(docs).select("doc_id", "secrets")
    plain = F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["at"], s["end"])), ",")
    count = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return rows.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
