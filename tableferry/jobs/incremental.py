"""Incremental loads from a table or folder, using job bookmarks for exactly-once output."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame

from tableferry.sources.bookmarks import BookmarkedRun, BookmarkMode, Increment
from tableferry.sources.object_store import ObjectStore
from tableferry.sources.stored_table import StoredTable
from tableferry.sources.text_files import explode_object_lines

log = logging.getLogger(__name__)


def load_new_rows(
    job: str,
    source: str,
    rows: DataFrame,
    position: str,
    output: StoredTable,
    mode: BookmarkMode | str = BookmarkMode.DISABLE,
) -> Increment:
    """Read the source rows whose ``position`` column is past the job's bookmark.

    With bookmarks enabled, the rows are appended to the output. Other modes only return them,
    because a later run would read them again.
    """
    run = BookmarkedRun(output, job, mode)
    increment = run.read_rows(source, rows, position)
    if run.mode == BookmarkMode.ENABLE and increment.count:
        run.write(increment.rows)
    run.commit()
    log.info(
        "%s read %d rows of %s up to %s", job, increment.count, source, increment.last
    )
    if run.mode != BookmarkMode.ENABLE:
        log.info("%s wrote nothing, because its bookmark mode is %s", job, run.mode)
    return increment


def load_new_files(
    job: str, source: str, store: ObjectStore, file_filter: Column, output: StoredTable
) -> bool:
    """Append the lines of unprocessed files and return whether any such files were found."""
    run = BookmarkedRun(output, job, BookmarkMode.ENABLE)
    files = run.read_files(source, store, file_filter)
    if files is None:
        log.info("%s found no new files in %s", job, source)
    else:
        run.write(explode_object_lines(files))
    run.commit()
    return files is not None
