"""Incremental and streaming maintenance of staged tables.

Staged tables live in a :class:`~wattgrid.streaming.store.SnapshotTable`
(day partitions, copy-on-write, committed by an atomic manifest), and every
merge rule is idempotent, so a batch that is replayed after a stop changes
nothing.
"""
