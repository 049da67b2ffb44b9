"""Table maintenance: compact appended rows into daily partitions and find orphaned directories."""

from __future__ import annotations

from posixpath import dirname

from tradewind.sinks.store import DAY_COLUMN, StoreSnapshot, Transaction


def partition_recent_rows(txn: Transaction, min_appends: int = 16) -> None:
    """Compact the ``recent`` rows of each table with at least ``min_appends`` appends. Each row is compacted once."""
    for table in list(txn.contents):
        if len(txn.folders(table, days=[])) >= min_appends:
            txn.replace_days(table, [], txn.read(table, days=[]))


def list_orphaned_folders(snapshot: StoreSnapshot) -> list[str]:
    """List unreferenced directories left by earlier or failed runs. They are safe to delete while no job is running."""
    referenced_folders = {
        folder for table in snapshot.contents for folder in snapshot.folders(table)
    }
    referenced_parents = set(map(dirname, referenced_folders))
    candidates = []
    for table in snapshot.root.children():
        for write_dir in (
            f"{table}/{child}"
            for child in snapshot.root.children(table)
            if child.startswith("stored_write=")
        ):
            if write_dir in referenced_parents:
                candidates += [
                    f"{write_dir}/{child}"
                    for child in snapshot.root.children(write_dir)
                    if child.startswith(DAY_COLUMN)
                ]
            else:
                candidates.append(write_dir)
    return [
        snapshot.root.path(folder)
        for folder in candidates
        if folder not in referenced_folders
    ]
