"""Parsing and validation of the shared settings file and the separate storage credentials file."""

from __future__ import annotations

import inspect
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from rillworks.sources.tables import TABLE_NAMES, Table

START_POSITIONS = ("latest", "earliest")

# Maps each credentials file key to its Hadoop S3A config key.
CREDENTIAL_SETTINGS = {
    "access_key": "spark.hadoop.fs.s3a.access.key",
    "secret_key": "spark.hadoop.fs.s3a.secret.key",
    "session_token": "spark.hadoop.fs.s3a.session.token",
}
_SECRET_NAME_PATTERN = re.compile(
    r"(secret|password|jaas\.config|(access|secret)\.key|session\.token)$"
)


class SettingsError(ValueError):
    """Raised when the settings are incomplete or invalid."""


@dataclass(frozen=True)
class FolderSettings:
    """Job input and output paths. Each is a local path or a URL such as ``s3a://bucket/folder``.

    ``output`` and ``checkpoints`` get one subfolder per job. ``drop`` receives the crime CSV files,
    and ``tables`` holds the stored tables as ``NAME.parquet``.
    """

    output: str
    checkpoints: str
    drop: str | None = None
    tables: str | None = None


@dataclass(frozen=True)
class TopicSettings:
    """Kafka settings. Without a ``broker``, topics are read from their recorded tables.

    ``start`` applies only to jobs without a checkpoint. ``options`` are passed to the Kafka
    connector. ``crime`` is the topic that crime records are published to.
    """

    broker: str | None = None
    text: str = "chat-lines"
    person: str = "people"
    start: str = "latest"
    options: Mapping[str, Any] = field(default_factory=dict)
    crime: str = "crime-records"

    def __post_init__(self) -> None:
        if self.start not in START_POSITIONS:
            raise SettingsError(
                f"topics.start is {self.start!r}, not one of {START_POSITIONS}"
            )
        _reject_secrets(self.options)


@dataclass(frozen=True)
class BatchSettings:
    """Micro-batch size limits and trigger interval (by default, batches run back to back).

    ``max_files`` applies to the drop folder, ``max_records`` to Kafka and ``max_bytes`` to stored
    tables. Input beyond a limit is deferred to the next batch.
    """

    max_files: int = 2
    max_records: int | None = None
    max_bytes: int | None = None
    interval: str | None = None

    def __post_init__(self) -> None:
        for name in ("max_files", "max_records", "max_bytes"):
            limit = getattr(self, name)
            if limit is not None and (not isinstance(limit, int) or limit < 1):
                raise SettingsError(
                    f"batches.{name} is {limit!r}, not a positive whole number"
                )


@dataclass(frozen=True)
class Settings:
    """A parsed settings file, with one field per section.

    ``tables`` overrides the paths of tables stored outside ``folders.tables``. ``patterns`` holds
    file name globs that filter streams from ``drop`` or from a table. ``jobs`` holds the
    parameters of each job and report, and ``spark`` configures the CLI's session.
    """

    folders: FolderSettings
    topics: TopicSettings = field(default_factory=TopicSettings)
    batches: BatchSettings = field(default_factory=BatchSettings)
    tables: Mapping[str, str] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=dict)
    jobs: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    spark: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.folders.output.rstrip("/") == self.folders.checkpoints.rstrip("/"):
            raise SettingsError("folders.output and folders.checkpoints must differ")
        _reject_unknown_keys(self.tables, set(TABLE_NAMES), "[tables]")
        _reject_unknown_keys(self.patterns, {"drop", *TABLE_NAMES}, "[patterns]")
        _reject_secrets(self.spark)

    def drop_folder(self) -> str:
        if not self.folders.drop:
            raise SettingsError(
                "the drop folder is needed, but folders.drop is not set"
            )
        return self.folders.drop

    def tables_folder(self) -> str:
        if not self.folders.tables:
            raise SettingsError(
                "a stored table is needed, but folders.tables is not set"
            )
        return self.folders.tables

    def table_path(self, table: Table) -> str:
        return self.tables.get(table.name) or table.path_in(self.tables_folder())

    def parameters(self, name: str, plan: Callable[..., Any]) -> Mapping[str, Any]:
        """Return the settings for job or report ``name``; each must be an optional ``plan`` parameter."""
        declared_params = inspect.signature(plan).parameters.values()
        optional_names = {
            param.name for param in declared_params if param.default is not param.empty
        }
        configured_params = self.jobs.get(name, {})
        _reject_unknown_keys(configured_params, optional_names, f"[jobs.{name}]")
        return configured_params


def parse_settings(text: str) -> Settings:
    """Parse settings from TOML text. Unknown keys are rejected to catch typos."""
    sections = _parse_toml(text)
    for name, section_cls in (
        ("folders", FolderSettings),
        ("topics", TopicSettings),
        ("batches", BatchSettings),
    ):
        sections[name] = _build_section(
            section_cls, sections.get(name, {}), f"[{name}]"
        )
    return _build_section(Settings, sections, "the settings")


def parse_credentials(text: str) -> dict[str, str]:
    """Parse the TOML text of a credentials file into configuration for a new Spark session."""
    entries = _parse_toml(text)
    _reject_unknown_keys(entries, set(CREDENTIAL_SETTINGS), "the credentials")
    return {CREDENTIAL_SETTINGS[key]: value for key, value in entries.items()}


def _parse_toml(text: str) -> dict[str, Any]:
    try:
        return tomllib.loads(text)
    except tomllib.TOMLDecodeError as error:
        raise SettingsError(f"not valid TOML: {error}") from error


def _build_section(
    section_cls: type, entries: Mapping[str, Any], section_label: str
) -> Any:
    _reject_unknown_keys(
        entries, {member.name for member in fields(section_cls)}, section_label
    )
    try:
        return section_cls(**entries)
    except TypeError as error:
        raise SettingsError(f"{section_label} is incomplete: {error}") from error


def _reject_unknown_keys(
    entries: Mapping[str, Any], allowed_keys: set[str], section_label: str
) -> None:
    if unknown_keys := sorted(set(entries) - allowed_keys):
        raise SettingsError(
            f"unknown entries in {section_label}: {', '.join(unknown_keys)}"
        )


def _reject_secrets(entries: Mapping[str, Any]) -> None:
    if secret_keys := sorted(
        key for key in entries if _SECRET_NAME_PATTERN.search(key)
    ):
        raise SettingsError(
            f"credentials do not belong in the settings: {', '.join(secret_keys)}"
        )
