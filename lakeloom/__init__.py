"""Build and incrementally load date-partitioned Parquet tables from SQL templates with Spark."""

from lakeloom.functions.dates import DateRange, Grain
from lakeloom.functions.layouts import Layout, NamedKeys
from lakeloom.plans.catch_up import catch_up
from lakeloom.plans.chain import run_chain
from lakeloom.plans.job import KeyPolicy, LoadJob, LoadWindow
from lakeloom.plans.journal import Outcome, Run
from lakeloom.plans.loader import preview_load, run_load
from lakeloom.plans.provision import Declaration, provision_tables
from lakeloom.session import build_session
from lakeloom.sources.workspace import Database, Workspace

__all__ = [
    "Database",
    "DateRange",
    "Declaration",
    "Grain",
    "KeyPolicy",
    "Layout",
    "LoadJob",
    "LoadWindow",
    "NamedKeys",
    "Outcome",
    "Run",
    "Workspace",
    "build_session",
    "catch_up",
    "preview_load",
    "provision_tables",
    "run_chain",
    "run_load",
]
