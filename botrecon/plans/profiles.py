"""Audit profiles: which queues, folders, bots and codes one audit covers.

The ``sources`` table has one row per process (work queue).  It is a small
configuration table that grows with the queues, not with the data, so it is
brought to the driver once and turned into literal filters and lookups that Spark can push into the
scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Source:
    process: str
    profile: str
    variant: str
    bot_name: str
    work_folder: str
    artifact_folder: str
    match_mode: str


@dataclass(frozen=True)
class Profile:
    name: str
    sources: tuple[Source, ...]

    @property
    def variant(self) -> str:
        return self.sources[0].variant if self.sources else "records"

    @property
    def match_mode(self) -> str:
        return self.sources[0].match_mode if self.sources else "window"

    @property
    def processes(self) -> list[str]:
        return sorted({s.process for s in self.sources})

    @property
    def bot_names(self) -> list[str]:
        return sorted({s.bot_name for s in self.sources})

    @property
    def work_folders(self) -> list[str]:
        return sorted({s.work_folder for s in self.sources})

    def folder_process(self) -> dict[str, str | None]:
        """Process of each work folder, None where several processes share it."""
        out: dict[str, set[str]] = {}
        for s in self.sources:
            out.setdefault(s.work_folder, set()).add(s.process)
        return {k: (next(iter(v)) if len(v) == 1 else None) for k, v in out.items()}

    def process_bot(self) -> dict[str, str]:
        return {s.process: s.bot_name for s in self.sources}


def load_sources(sources: DataFrame) -> list[Source]:
    cols = list(Source.__dataclass_fields__)
    return [Source(**{c: r[c] for c in cols}) for r in sources.select(*cols).collect()]


def load_profiles(sources: DataFrame) -> dict[str, Profile]:
    """All profiles named in ``sources``, in name order."""
    by_name: dict[str, list[Source]] = {}
    for s in load_sources(sources):
        by_name.setdefault(s.profile, []).append(s)
    return {n: Profile(n, tuple(sorted(v, key=lambda s: s.process))) for n, v in sorted(by_name.items())}


def load_profile(sources: DataFrame, name: str) -> Profile:
    """One profile; a name with no sources gives an empty profile."""
    return load_profiles(sources).get(name, Profile(name, ()))


def literal_table(spark, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small table of literal rows built inside the JVM (no Python task runs to produce it)."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast("string").alias(n) for n in names])
    structs = [F.struct(*[F.lit(v).cast("string").alias(n) for v, n in zip(r, names)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def literal_lookup(mapping: dict, key: Column) -> Column:
    """Look a column up in a small literal mapping; NULL when absent.

    Small mappings become a ``CASE`` chain and larger ones a constant map, both
    inside the generated code, so configuration lookups need no join or shuffle.
    """
    items = [(k, v) for k, v in mapping.items() if k is not None]
    if not items:
        return F.lit(None).cast("string")
    if len(items) <= 64:
        out = None
        for k, v in items:
            out = F.when(key == F.lit(k), F.lit(v)) if out is None else out.when(key == F.lit(k), F.lit(v))
        return out.cast("string")
    kv: list[Column] = []
    for k, v in items:
        kv += [F.lit(k), F.lit(v).cast("string")]
    return F.try_element_at(F.create_map(*kv), key)
