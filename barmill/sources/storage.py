"""File access from Spark tasks through PyArrow filesystems.

Spark's built-in file sources skip names that start with an underscore or a dot, fail on colons, and
cannot read just the first line. Use this module for folders whose key names we do not control.
"""

import codecs
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from barmill.errors import SettingsError
from barmill.sources import filesystem

# A file is treated as compressed only if both its extension and its magic bytes match a codec.
COMPRESSIONS = {
    ".gz": ("gzip", b"\x1f\x8b"),
    ".bz2": ("bz2", b"BZh"),
    ".zst": ("zstd", b"\x28\xb5\x2f\xfd"),
}

_S3_SETTINGS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}
_PROBE_BYTES = 4096


def codec_name(encoding: str) -> str:
    """Return the Python codec name for an encoding. The header parser strips any UTF-8 BOM."""
    try:
        return codecs.lookup(encoding).name.removesuffix("-sig")
    except LookupError:
        raise SettingsError(
            f"{encoding!r} is no encoding, as UTF-8 or latin-1 are"
        ) from None


@dataclass(frozen=True)
class Folder:
    """A folder on local disk, HDFS or an object store. Keys are paths relative to it."""

    files: fs.FileSystem
    path: str

    @staticmethod
    def at(spark: SparkSession, location: str) -> "Folder":
        """Resolve a location as Spark would. S3 locations use the session's S3A settings."""
        scheme, authority, path = filesystem.uri_parts(spark, location)
        if scheme == "file":
            return Folder(fs.LocalFileSystem(), path)
        if scheme in ("s3", "s3a"):
            conf = spark.sparkContext._jsc.hadoopConfiguration()
            options = {
                option: conf.get(f"fs.s3a.bucket.{authority}.{key}")
                or conf.get(f"fs.s3a.{key}")
                for option, key in _S3_SETTINGS.items()
            }
            s3_kwargs = {option: value for option, value in options.items() if value}
            return Folder(fs.S3FileSystem(**s3_kwargs), authority + path.rstrip("/"))
        arrow_fs, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        return Folder(arrow_fs, root.rstrip("/") + path.rstrip("/"))

    def entries(
        self, subfolder: str = "", recursive: bool = False
    ) -> dict[str, fs.FileInfo]:
        """List a subfolder's files and folders by key. A missing subfolder yields an empty dict.

        Hadoop's ``.crc`` checksum sidecar files are excluded on the local filesystem.
        """
        base_dir = f"{self.path}/{subfolder}".rstrip("/")
        selector = fs.FileSelector(base_dir, allow_not_found=True, recursive=recursive)
        infos = self.files.get_file_info(selector)
        path_parts = (
            info.path.rpartition("/")
            for info in infos
            if self.files.type_name == "local"
        )
        checksum_paths = {f"{parent}/.{name}.crc" for parent, _, name in path_parts}
        prefix_len = len(self.path) + 1
        return {
            info.path[prefix_len:]: info
            for info in infos
            if info.path not in checksum_paths
        }

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for binary reading."""
        return self.files.open_input_file(f"{self.path}/{key}")

    @contextmanager
    def open_lines(
        self, key: str, encoding: str, start: int = 0, end: int | None = None
    ) -> Iterator[io.TextIOWrapper]:
        """Open a file as text, optionally limited to the lines that start within a byte range.

        Line endings are normalized to LF. Byte ranges require an uncompressed file and an encoding
        that satisfies ``can_split``.
        """
        with self.open(key) as file:
            newline = "\n".encode(encoding)
            split_start = _find_line_start(file, start, newline)
            split_end = (
                file.size() if end is None else _find_line_start(file, end, newline)
            )
            stream = file.get_stream(split_start, split_end - split_start)
            for extension, (compression, magic_bytes) in COMPRESSIONS.items():
                if (
                    key.endswith(extension)
                    and file.read_at(len(magic_bytes), 0) == magic_bytes
                ):
                    stream = pa.CompressedInputStream(stream, compression)
            yield io.TextIOWrapper(stream, encoding, errors="replace")


def can_split(encoding: str) -> bool:
    """Return whether the encoding is splittable, i.e. lines can be decoded starting mid-file."""
    return "\n\n".encode(encoding) == 2 * "\n".encode(encoding)


def _find_line_start(file: pa.NativeFile, offset: int, newline: bytes) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    width = len(newline)
    line_pattern = re.compile(b"(?s)(?:.{%d})*?%s" % (width, re.escape(newline)))
    for position in range((offset - 1) // width * width, file.size(), _PROBE_BYTES):
        if match := line_pattern.match(file.read_at(_PROBE_BYTES, position)):
            return position + match.end()
    return file.size()
