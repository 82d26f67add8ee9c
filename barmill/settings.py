"""Report job configuration: source, target and column mappings."""

import codecs
import tomllib
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from pathlib import Path

from barmill.errors import SettingsError, UnsupportedFormatError
from barmill.schemas import BAR_WITH_METADATA, FEED_HEADERS

REPORT_FORMATS = ("parquet", "csv")
ALL_COLUMNS = "all"

_OTHER_CORE_COLUMNS = ("Mnemonic", "EndPrice")

# Charsets that Spark supports for CSV, keyed by Python codec name.
_CHARSETS = {
    "ascii": "US-ASCII",
    "iso8859-1": "ISO-8859-1",
    "utf-8": "UTF-8",
    "utf-16-be": "UTF-16BE",
    "utf-16-le": "UTF-16LE",
}


@dataclass(frozen=True)
class InputColumns:
    """Source names of the seven columns required to build a report.

    ``selected`` lists the columns to read. A bar with a missing value in any selected or required
    column is dropped, even if the report does not otherwise use that column. Set it to ``all`` to
    select every source column.
    """

    isin: str = "ISIN"
    trade_date: str = "Date"
    bar_time: str = "Time"
    start_price: str = "StartPrice"
    min_price: str = "MinPrice"
    max_price: str = "MaxPrice"
    traded_volume: str = "TradedVolume"
    selected: tuple[str, ...] | str = _OTHER_CORE_COLUMNS

    def __post_init__(self) -> None:
        if isinstance(self.selected, str) and self.selected != ALL_COLUMNS:
            raise SettingsError(
                f'selected is a list of names or "all", not {self.selected!r}'
            )

    def input_names(self) -> dict[str, str]:
        """Map internal names to source names for every column that the source must have."""
        selected = (
            _OTHER_CORE_COLUMNS if self.selected == ALL_COLUMNS else self.selected
        )
        names = {
            column: name
            for column, name in asdict(self).items()
            if column != "selected"
        }
        aliases = {
            alias: column
            for column in BAR_WITH_METADATA
            if column not in names
            for alias in (column, FEED_HEADERS[column])
        }
        extras = [name for name in selected if name not in names.values()]
        return names | {
            aliases.get(name, f"selected_{i}"): name for i, name in enumerate(extras)
        }


@dataclass(frozen=True)
class OutputColumns:
    """Output names of the eight report columns."""

    isin: str = "isin"
    date: str = "date"
    opening_price: str = "opening_price"
    closing_price: str = "closing_price"
    min_price: str = "min_price"
    max_price: str = "max_price"
    traded_volume: str = "traded_volume"
    pct: str = "pct"

    def __post_init__(self) -> None:
        names = [name.lower() for name in self.stored_names().values()]
        if len(set(names)) < len(names) or not all(names):
            raise SettingsError(
                f"output column names must be distinct and not empty: {names}"
            )

    def stored_names(self) -> dict[str, str]:
        """Map each report column to its output name, in schema order."""
        return asdict(self)


@dataclass(frozen=True)
class SourceSettings:
    """Source CSV directory and read options.

    Strict mode fails on a file that lacks a selected column or contains a malformed value.
    Permissive mode skips files with missing columns and treats malformed values as null. A file
    that cannot be fully read, such as a corrupt archive, fails in both modes unless
    ``skip_unreadable`` is set, in which case it yields no rows.
    """

    root: str
    strict: bool = True
    skip_unreadable: bool = False
    encoding: str = "UTF-8"
    columns: InputColumns = field(default_factory=InputColumns)


@dataclass(frozen=True)
class TargetSettings:
    """Target storage for the reports (directory ``prefix``) and the ledger (file ``ledger_key``).

    ``day_file_pattern`` is the Spark date pattern in the file names of reports stored as one file
    per day. By default, dates such as ``20210914`` and ``2021-09-14`` are matched. ``encoding``
    applies to CSV reports and the ledger.
    """

    root: str
    prefix: str = "daily/"
    file_format: str = "parquet"
    ledger_key: str = "meta.csv"
    columns: OutputColumns = field(default_factory=OutputColumns)
    day_file_pattern: str | None = None
    encoding: str = "UTF-8"

    @property
    def charset(self) -> str:
        """The Spark charset name for ``encoding``."""
        return _CHARSETS[codecs.lookup(self.encoding).name]

    def __post_init__(self) -> None:
        try:
            _CHARSETS[codecs.lookup(self.encoding).name]
        except LookupError:
            supported = ", ".join(_CHARSETS.values())
            raise SettingsError(
                f"a target is in {supported}, not in {self.encoding!r}"
            ) from None
        if self.file_format not in REPORT_FORMATS:
            raise UnsupportedFormatError(
                f"reports are stored as parquet or csv, not as {self.file_format!r}"
            )
        if not self.prefix.strip("/") or not self.ledger_key.strip("/"):
            raise SettingsError(
                "prefix and ledger_key must name a place below the target's root"
            )


@dataclass(frozen=True)
class JobSettings:
    """Top-level settings for a report job.

    ``report_date`` is also the default date for requests. ``request_patterns`` lists the Spark date
    patterns accepted in requests in addition to the built-in formats.
    """

    report_date: date
    source: SourceSettings
    target: TargetSettings
    request_patterns: tuple[str, ...] = ()


def load_settings(path: str | Path) -> JobSettings:
    """Read settings from a TOML file laid out like ``examples/settings.toml``."""
    try:
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        source = config.pop("source")
        target = config.pop("target")
        input_columns = source.pop("columns", {})
        if "selected" in input_columns and not isinstance(
            input_columns["selected"], str
        ):
            input_columns["selected"] = tuple(input_columns["selected"])
        output_columns = target.pop("columns", {})
        date_format = config.pop("date_format", "%Y-%m-%d")
        if isinstance(config["report_date"], str):
            config["report_date"] = datetime.strptime(
                config["report_date"], date_format
            ).date()
        return JobSettings(
            request_patterns=tuple(config.pop("request_patterns", ())),
            source=SourceSettings(columns=InputColumns(**input_columns), **source),
            target=TargetSettings(columns=OutputColumns(**output_columns), **target),
            **config,
        )
    except SettingsError:
        raise
    except KeyError as error:
        raise SettingsError(f"{path} lacks the setting {error}") from error
    except (OSError, TypeError, ValueError) as error:
        raise SettingsError(f"cannot use the settings in {path}: {error}") from error
