"""Declared schemas and readers for the corpus tables.

Tables are read with declared schemas, never inferred, so a changed file
fails loudly instead of silently changing types. ``Tables`` reads one folder
holding ``<name>.parquet`` for each table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import strip_ws

BOOK_LINES_SCHEMA = "line_id bigint, work_id bigint, text string, loaded_at timestamp"
WORKS_SCHEMA = (
    "work_id bigint, title string, author string, lang string, "
    "subjects array<string>, release_year int, rights string"
)
LINE_EDITS_SCHEMA = (
    "edit_id bigint, line_id bigint, work_id bigint, op string, text string, edited_at timestamp"
)
STOP_LISTS_SCHEMA = "word string, lexicon string, lang string"
LEXICON_ENTRIES_SCHEMA = "word string, sentiment string, lexicon string, score int"
LEXEMES_SCHEMA = "word string, lang string, lemma string"
DOCUMENTS_SCHEMA = "doc_id bigint, text string"

SCHEMAS = {
    "book_lines": BOOK_LINES_SCHEMA,
    "works": WORKS_SCHEMA,
    "line_edits": LINE_EDITS_SCHEMA,
    "stop_lists": STOP_LISTS_SCHEMA,
    "lexicon_entries": LEXICON_ENTRIES_SCHEMA,
    "lexemes": LEXEMES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Readers for the corpus tables stored as Parquet under one folder."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def is_directory(self, name: str) -> bool:
        """Whether a table is stored as a folder of files (on any Hadoop file system)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(path).isDirectory()

    def stream(self, name: str, max_files_per_trigger: int = 1) -> DataFrame:
        """Read a table as a stream of micro-batches, one or more files each.

        A table stored as a folder is streamed file by file as files arrive;
        a single-file table is picked out of its parent folder by name.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
        if self.is_directory(name):
            return reader.parquet(self.path(name))
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.root)

    def book_lines(self) -> DataFrame:
        return self.read("book_lines")

    def works_raw(self) -> DataFrame:
        return self.read("works")

    def works(self) -> DataFrame:
        """The catalog with repeated rows counted once and titles trimmed."""
        return catalog(self.works_raw())

    def line_edits(self) -> DataFrame:
        return self.read("line_edits")

    def stop_lists(self) -> DataFrame:
        return self.read("stop_lists")

    def lexicon_entries(self) -> DataFrame:
        return self.read("lexicon_entries")

    def lexemes(self) -> DataFrame:
        return self.read("lexemes")

    def documents(self) -> DataFrame:
        """Texts delivered as a whole, not line by line."""
        return self.read("documents")


def catalog(works: DataFrame) -> DataFrame:
    """One row per work_id, title trimmed of surrounding white space.

    Repeated catalog rows are identical, so any copy will do.
    """
    return works.dropDuplicates(["work_id"]).withColumn("title", strip_ws(F.col("title")))
