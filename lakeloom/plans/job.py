"""Load job configuration and argument parsing."""

import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from enum import StrEnum

from lakeloom.errors import InvalidJob
from lakeloom.functions.dates import MIN_DATE, MAX_DATE, Grain
from lakeloom.functions.layouts import Layout, NamedKeys
from lakeloom.operators.definitions import BOUND_FIELDS, LOG_LEVELS, UNSET_BOUND
from lakeloom.sources.workspace import Workspace

REQUIRED_ARGUMENTS = {
    "root": "folder or bucket URI below which tables have their workspaces",
    "db": "database of the target table",
    "table_name": "name of the target table",
    "region_name": "label of the deployment, kept in the run's record",
    "partition_name": "partition key, or keys joined by commas; its name gives the layout",
}

OPTIONAL_ARGUMENTS = {
    "path_sql_origem": "SQL template file; this or inline_sql is required",
    "inline_sql": "SQL template text, preferred to the file",
    "prefix": "folder of the table's workspace below the root, by default <db>/<table_name>",
    "defasagem": "lag: load this many periods before the run date",
    "reprocessamento": "true to reload earlier periods as well",
    "range_reprocessamento": "how many earlier periods to reload",
    "dia_corte": "cut-off day: the only day of the month on which to reload them",
    "dt_ini": "first period of a backfill, yyyyMMdd or yyyyMM; overrides lag and reprocessing",
    "dt_fim": "last period of a backfill, yyyyMMdd or yyyyMM",
    "key_policy": "check, stamp or route: what to do with the result's own partition keys",
    "source_db": "database of the template's unqualified tables, by default the target's",
    "source_lags": "lags expected of the sources, as db.table=1,db.other=2",
    "gated": "true to refuse the load until every upstream partition is there",
    "single_pass": "true or false, to force or forbid evaluating many periods in one pass",
    "batch_size": "how many periods to write and commit at a time",
    "log_level": "least severe level to keep in the run's log",
    "job_name": "name shown in the run's record",
    "job_owner": "team that answers for the table",
}


class KeyPolicy(StrEnum):
    """How a load handles the partition key columns in the query result."""

    CHECK = "check"
    """Validate that the keys match the partition being loaded; a mismatch fails that partition."""

    STAMP = "stamp"
    """Write every row to the partition being loaded. Key columns are optional and ignored."""

    ROUTE = "route"
    """Partition rows dynamically by their keys. If periods write to the same partition, the last one wins."""


@dataclass(frozen=True)
class LoadWindow:
    """The range of periods that a run loads.

    If `start` and `end` are set, the window covers all periods between them. Otherwise it covers the
    period `lag` periods before the run date, plus the preceding `reprocess_range` periods.
    `cutoff_day` restricts that reprocessing to runs on the given day of the month.
    """

    lag: int = 0
    reprocess_range: int = 0
    cutoff_day: int | None = None
    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if (self.start is None) != (self.end is None):
            raise InvalidJob("A backfill needs both a start and an end")

    def periods(self, grain: Grain, as_of: date) -> list[date]:
        """Return the start date of each period to load for a run on `as_of`, oldest first."""
        if self.start and self.end:
            return grain.periods(self.start, self.end) if self.start <= self.end else []
        last = grain.number(as_of) - self.lag
        first = last - (
            self.reprocess_range if self.cutoff_day in (None, as_of.day) else 0
        )
        ordinals = range(
            max(first, grain.number(MIN_DATE)), min(last, grain.number(MAX_DATE)) + 1
        )
        return [grain.start(ordinal) for ordinal in ordinals]


@dataclass(frozen=True)
class LoadJob:
    """Configuration for a load: the SQL template, the target table and the load options.

    `single_pass` controls whether multiple periods are evaluated with one scan of each source. If
    None, it is enabled for templates that read at most one table, where it is always beneficial.
    Enable it explicitly for a join whose conditions already prevent matches across periods.

    `rebalance` shuffles the result to produce evenly sized files. Disable it for a template that is
    evaluated per period and ends in DISTINCT or GROUP BY, whose own shuffle has the same effect.

    `stage_first_cte` applies to templates evaluated per period, such as self-referencing ones. If the
    first CTE reads a single unpartitioned source, that source is scanned only once for all periods.
    """

    target: Workspace
    layout: Layout | NamedKeys
    sql: str | None = None
    sql_path: str | None = None
    window: LoadWindow = LoadWindow()
    key_policy: KeyPolicy = KeyPolicy.CHECK
    source_db: str | None = None
    source_lags: Mapping[str, int] = field(default_factory=dict)
    gated: bool = False
    single_pass: bool | None = None
    batch_size: int | None = None
    log_level: str = "INFO"
    name: str | None = None
    owner: str | None = None
    region: str | None = None
    rebalance: bool = True
    stage_first_cte: bool = False

    def __post_init__(self) -> None:
        if self.sql is None and self.sql_path is None:
            raise InvalidJob("A job needs inline SQL or the path of a SQL file")
        if self.batch_size is not None and self.batch_size < 1:
            raise InvalidJob("A batch holds at least one period")
        if isinstance(self.layout, NamedKeys) and (
            self.gated or self.window != LoadWindow()
        ):
            raise InvalidJob(
                "Only a job whose keys spell a date can have a window or a gate"
            )

    @property
    def default_db(self) -> str:
        """The database used to resolve unqualified table names in the template."""
        return self.source_db or self.target.db

    def parameters(self) -> dict[str, str]:
        """Return the job settings to include in the run record."""
        values = {
            "partition_name": ",".join(self.layout.keys),
            "path_sql_origem": self.sql_path,
            **asdict(self.window),
            "key_policy": self.key_policy,
            "gated": self.gated,
            "job_name": self.name,
            "job_owner": self.owner,
            "region_name": self.region,
        }
        return {name: str(value) for name, value in values.items() if value is not None}

    @classmethod
    def from_arguments(cls, arguments: Mapping[str, object]) -> "LoadJob":
        """Build a job from launch arguments. Names are case-insensitive and values are parsed as strings.

        Blank values are treated as missing, except for backfill bounds. A blank bound more likely
        means a backfill lost its dates, and that must not silently fall back to a regular run.
        """
        provided_args = {
            name.lower(): str(value)
            for name, value in arguments.items()
            if value is not None
            and (str(value).strip() or name.lower() in BOUND_FIELDS)
        }
        missing = [name for name in REQUIRED_ARGUMENTS if name not in provided_args]
        if missing:
            raise InvalidJob(f"Missing required arguments: {', '.join(missing)}")
        unknown = sorted(
            provided_args.keys() - {*REQUIRED_ARGUMENTS, *OPTIONAL_ARGUMENTS}
        )
        if unknown:
            raise InvalidJob(f"Unknown arguments: {', '.join(unknown)}")

        def parse_arg(name, parser, default=None):
            try:
                return (
                    parser(provided_args[name].strip().lower())
                    if name in provided_args
                    else default
                )
            except (KeyError, ValueError) as error:
                raise InvalidJob(
                    f"Argument {name} cannot be {provided_args[name]!r}"
                ) from error

        reprocess = parse_arg("reprocessamento", _parse_flag, False)
        log_level = provided_args.get("log_level", "").upper()
        return cls(
            target=Workspace(
                provided_args["root"],
                provided_args["db"],
                provided_args["table_name"],
                provided_args.get("prefix"),
            ),
            layout=Layout.of(*parse_arg("partition_name", _parse_list)),
            sql=provided_args.get("inline_sql"),
            sql_path=provided_args.get("path_sql_origem"),
            window=LoadWindow(
                lag=parse_arg("defasagem", int, 0),
                reprocess_range=(
                    parse_arg("range_reprocessamento", int, 0) if reprocess else 0
                ),
                cutoff_day=parse_arg("dia_corte", int),
                start=parse_arg("dt_ini", _parse_bound),
                end=parse_arg("dt_fim", _parse_bound),
            ),
            key_policy=parse_arg("key_policy", KeyPolicy, KeyPolicy.CHECK),
            source_db=parse_arg("source_db", str),
            source_lags=parse_arg("source_lags", _parse_lags, {}),
            gated=parse_arg("gated", _parse_flag, False),
            single_pass=parse_arg("single_pass", _parse_flag),
            batch_size=parse_arg("batch_size", int),
            log_level=log_level if log_level in LOG_LEVELS else "INFO",
            name=provided_args.get("job_name"),
            owner=provided_args.get("job_owner"),
            region=provided_args["region_name"],
        )


def _parse_flag(text: str) -> bool:
    return {"true": True, "1": True, "false": False, "0": False}[text]


def _parse_list(text: str) -> list[str]:
    return [item.strip() for item in text.split(",")]


def _parse_lags(text: str) -> dict[str, int]:
    return {
        table.strip(): int(lag)
        for table, lag in (item.split("=") for item in text.split(","))
    }


def _parse_bound(text: str) -> date | None:
    if text == UNSET_BOUND:
        return None
    if not re.fullmatch("[1-9][0-9]{5}([0-9]{2})?", text):
        raise ValueError("not yyyyMM or yyyyMMdd")
    return date(int(text[:4]), int(text[4:6]), int(text[6:] or 1))
