"""Column helpers that several corpus operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.session import run_dir

#: White space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
#: A word is a run of other characters.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_hashes(text: Column) -> Column:
    """A 64-bit hash for each word, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def row_key(doc_id: Column, text: Column) -> Column:
    """A 128-bit key of a row by its id and text; either may be null.

    It tells copies of one text apart by their ids, so that a join on it has no
    hot key, and still works where ids repeat.
    """
    name = F.coalesce(doc_id.cast("string"), F.lit(""))
    # lengths tell where the id ends, and null from empty
    lengths = [F.coalesce(F.char_length(c).cast("string"), F.lit("null")) for c in (doc_id.cast("string"), text)]
    return F.md5(F.concat_ws(" ", *lengths, name, text))


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose values later expressions can index at no cost.

    The optimizer copies a column's expression into the filters and projections
    above it.  Inside a lambda over an array that would compute it again for
    every element; it doesn't look through the generator used here.
    """
    made = F.struct(*(c.alias(n) for n, c in columns.items()))
    return df.select("*", F.explode_outer(F.array(made)).alias("_made")).select(*df.columns, "_made.*")


#: Where ``stored`` put the tables that are still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    What follows starts from these files, also after an executor is lost, and
    Spark knows their size when it picks a join.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def removed(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once all that was made from it is stored."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
