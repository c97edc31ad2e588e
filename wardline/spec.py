"""The declarative feature specification.

A spec is a small configuration table (one row per feature entry).  It is
read once on the driver and turned into Column expressions and a broadcast
routing table; no observation data passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBSERVATION_SOURCES = ("assessments", "lab_results", "medications")
KNOWN_SOURCES = OBSERVATION_SOURCES + ("bed_stays",)
# Kinds that yield no values.
SILENT_KINDS = ("static", "source_only", "derived")
# Kinds whose rows are routed by an exact code match.
ROUTED_KINDS = ("standard", "dialyse", "categorical_mapping", "fio2_corrected")
KNOWN_KINDS = ROUTED_KINDS + ("regex_match", "column_value", "drip_medication") + SILENT_KINDS
IMPUTATION_METHODS = (
    "interpolate_ffill_bfill",
    "interpolate_limit",
    "ffill",
    "ffill_zero",
    "ffill_bfill",
    "fillna_zero",
)


@dataclass(frozen=True)
class SpecEntry:
    position: int
    feature: str
    out_columns: tuple[str, ...]
    source_table: str
    kind: str
    codes: tuple[str, ...] = ()
    code_tiers: tuple[str, ...] = ()
    map_to: tuple[str, ...] = ()
    search_props: tuple[str, ...] = ()
    exclusion_pattern: str | None = None
    agg_method: str = "median"
    imputation_method: str | None = None
    default_value: float | None = None
    groups: tuple[str, ...] = ()

    @property
    def effective_kind(self) -> str:
        """Unknown kinds act as standard."""
        return self.kind if self.kind in KNOWN_KINDS else "standard"

    @property
    def yields_values(self) -> bool:
        return self.kind not in SILENT_KINDS

    @property
    def default(self) -> float:
        return 0.0 if self.default_value is None else float(self.default_value)

    @property
    def sums(self) -> bool:
        """Whether an hour without a value of this entry, but with others, counts as zero."""
        return (self.agg_method or "").lower() == "sum"

    def tier_of(self, i: int) -> str | None:
        return self.code_tiers[i] if i < len(self.code_tiers) else None


@dataclass
class FeatureSpec:
    name: str
    entries: list[SpecEntry] = field(default_factory=list)

    @classmethod
    def from_table(cls, feature_spec: DataFrame, name: str = "shipped") -> "FeatureSpec":
        rows = (
            feature_spec.where(F.col("spec_name") == name)
            .dropDuplicates(["spec_name", "position"])
            .orderBy("position")
            .collect()
        )
        if not rows:
            raise ValueError(f"no spec named {name!r}")
        entries = [
            SpecEntry(
                position=r["position"],
                feature=r["feature"],
                out_columns=tuple(r["out_columns"] or ()),
                source_table=r["source_table"],
                kind=r["kind"],
                codes=tuple(r["codes"] or ()),
                code_tiers=tuple(r["code_tiers"] or ()),
                map_to=tuple(r["map_to"] or ()),
                search_props=tuple(r["search_props"] or ()),
                exclusion_pattern=r["exclusion_pattern"],
                agg_method=r["agg_method"] or "median",
                imputation_method=r["imputation_method"],
                default_value=r["default_value"],
                groups=tuple(r["groups"] or ()),
            )
            for r in rows
        ]
        return cls(name=name, entries=entries)

    def validate_sources(self) -> None:
        """A spec entry naming an unknown source table makes the job fail."""
        for e in self.entries:
            if e.yields_values and e.source_table not in KNOWN_SOURCES:
                raise ValueError(f"spec entry {e.feature!r} names unknown source table {e.source_table!r}")

    @property
    def active(self) -> list[SpecEntry]:
        return [e for e in self.entries if e.yields_values]

    def entries_of(self, *kinds: str) -> list[SpecEntry]:
        return [e for e in self.active if e.effective_kind in kinds]

    def entry_for_kind(self, kind: str) -> SpecEntry | None:
        found = self.entries_of(kind)
        return found[0] if found else None

    def entry_for_column(self, column: str) -> SpecEntry | None:
        for e in self.active:
            if column in e.out_columns:
                return e
        return None

    @property
    def columns(self) -> list[str]:
        """Window columns: out_columns of every entry that yields values, in spec order."""
        out: list[str] = []
        for e in self.active:
            for c in e.out_columns:
                if c not in out:
                    out.append(c)
        return out

    def column_positions(self) -> list[tuple[str, int, int]]:
        """(column, entry position, order within the entry)."""
        return [(c, e.position, i) for e in self.active for i, c in enumerate(e.out_columns)]

    def column_entry(self) -> dict[str, SpecEntry]:
        return {c: e for e in self.active for c in e.out_columns}

    def routes(self, spark: SparkSession) -> DataFrame:
        """(source, code) -> (feature, column, tier, kind, position) for routed kinds.

        Unknown kinds act as standard.  A small, fixed-size table that is
        broadcast into the observation join.
        """
        rows = []
        for e in self.active:
            kind = e.effective_kind
            if kind not in ROUTED_KINDS:
                continue
            column = e.out_columns[0] if e.out_columns else e.feature.lower()
            for i, code in enumerate(e.codes):
                rows.append((e.source_table, code, e.feature, column, e.tier_of(i), kind, e.position))
        schema = T.StructType([
            T.StructField("source", T.StringType()),
            T.StructField("code", T.StringType()),
            T.StructField("feature", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("tier", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("position", T.IntegerType()),
        ])
        return spark.createDataFrame(rows, schema).dropDuplicates(["source", "code", "feature"])
