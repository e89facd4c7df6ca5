"""Jobs for entity linking and for syncing stored links with the encyclopedia."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, struct, when

from glossmill.jobs.folders import JobFolders
from glossmill.jobs.ingest import load_documents
from glossmill.linking import linker
from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.plans.workspace import materialize, write_table
from glossmill.sources.documents import read_manifests
from glossmill.sources.keyed_table import KeyedTable
from glossmill.sources.quarantine import ErrorPolicy

_LINK_KEY = ["doc_name", "char_begin", "char_end"]


def link_files(
    spark: SparkSession,
    manifest_dir: str,
    document_root: str,
    output_dir: str,
    encyclopedia: Encyclopedia,
    tasks: int | None = None,
    chooser: linker.Chooser = linker.choose_by_mean,
    policy: ErrorPolicy = ErrorPolicy.QUARANTINE,
    misspelt: bool = False,
    file_times: DataFrame | None = None,
) -> JobFolders:
    """Link entities in the documents listed in the manifests, reading files with `tasks` tasks.

    Writes one line per document: its name, then tab-separated `surface begin:end title score`
    entries. Surface forms and titles can contain spaces, so the lists are also written as a table.
    For `misspelt` see `linker.gather_evidence`, and for `file_times` see `load_documents`.
    """
    folders = JobFolders(output_dir)
    encyclopedia.load_for_linking()
    manifest = read_manifests(spark, manifest_dir)
    docs = load_documents(
        manifest, document_root, folders.quarantine, policy, tasks, file_times
    )
    write_mention_lists(
        docs, linker.links(docs, encyclopedia, chooser, misspelt), folders
    )
    return folders


def write_mention_lists(docs: DataFrame, links: DataFrame, folders: JobFolders) -> None:
    """Write each document's links as both a text line and a table row."""
    mention_lists = write_table(
        linker.mention_lists(docs.select("doc_name"), links), folders.table
    )
    mention_lists.select(concat_ws("\t", "doc_name", "scored_mentions")).write.text(
        folders.lines
    )


def link_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the link table, keyed by document and span."""
    schema = "doc_name STRING, char_begin INT, char_end INT, surface STRING, title STRING, score DOUBLE"
    return KeyedTable(spark, folder, schema, _LINK_KEY)


def refresh_links(
    store: KeyedTable, docs: DataFrame, encyclopedia: Encyclopedia, report_dir: str
) -> DataFrame:
    """Recompute links from the current encyclopedia and merge only the differences into the store.

    A single new page can change the priors and edges of any name, so all documents are relinked.
    Writes and returns a report of the links that were added, removed or retitled.
    """

    def nest_link_fields(links: DataFrame, alias: str) -> DataFrame:
        return links.select(
            *_LINK_KEY, struct("surface", "title", "score").alias(alias)
        )

    old, new = col("old"), col("new")
    diff_df = materialize(
        nest_link_fields(store.read(), "old")
        .join(
            nest_link_fields(linker.links(docs, encyclopedia), "new"), _LINK_KEY, "full"
        )
        .filter(~old.eqNullSafe(new))
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("retitled")
    )
    changes = diff_df.filter(~old.title.eqNullSafe(new.title)).select(
        *_LINK_KEY,
        old.title.alias("old_title"),
        new.title.alias("new_title"),
        change_type.alias("change_type"),
    )
    report = write_table(changes, report_dir)
    store.merge(
        diff_df.filter(new.isNotNull()).select(*_LINK_KEY, "new.*"),
        diff_df.filter(new.isNull()),
    )
    return report
