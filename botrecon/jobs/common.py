"""Shared plumbing of the jobs: table access and stage storage for one data root."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from botrecon.plans.profiles import Profile, load_profiles
from botrecon.sources.store import reuse_or_build, stage_path, store_root, write_stage
from botrecon.sources.tables import read_table

DEFAULT_PERIOD = "2022-12"
RECORDS_PROFILE = "Medical Records"
AUTO_BUNDLING = "Auto Bundling"
MANUAL_BUNDLING = "Manual Bundling"


@dataclass
class Audit:
    """One data root with its stage store; ``inputs`` names tables that stand in for the usual ones."""

    spark: SparkSession
    root: str
    store: str | None = None
    inputs: dict[str, str] = field(default_factory=dict)
    _tables: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name, self.inputs.get(name))
        return self._tables[name]

    def profiles(self) -> dict[str, Profile]:
        """All profiles, read once per job from the configuration table."""
        if "_profiles" not in self._tables:
            self._tables["_profiles"] = load_profiles(self.table("sources"))
        return self._tables["_profiles"]

    def profile(self, name: str) -> Profile:
        return self.profiles().get(name, Profile(name, ()))

    @property
    def store_dir(self) -> str:
        return store_root(self.spark, self.root, self.store)

    def stage_dir(self, table: str, profile: str, period: str) -> str:
        return stage_path(self.store_dir, table, profile, period)

    def write(self, df: DataFrame, table: str, profile: str, period: str) -> DataFrame:
        """Replace this profile's and period's stage by a new run and read it back."""
        return write_stage(df, self.stage_dir(table, profile, period))

    def stage(self, table: str, profile: str, period: str, build, reuse: bool = False, refresh: bool = False) -> DataFrame:
        """Reuse a finished stored stage when allowed, else build, store and read back."""
        return reuse_or_build(self.spark, self.stage_dir(table, profile, period), None, build, reuse, refresh)
