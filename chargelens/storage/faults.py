"""Distinguish storage I/O failures from data corruption.

Decoders raise OSError for corrupt data, and some suppress an OSError raised by the underlying stream.
Storage failures are often transient, so they must instead fail the task and let Spark retry it.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


class StorageError(Exception):
    """A file could not be read or written for reasons unrelated to its contents."""


@contextmanager
def storage_faults() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(str(error)) from error


class StoredFile(io.RawIOBase):
    """File wrapper that raises `StorageError` on I/O failures. Out-of-bounds seeks raise OSError instead."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def readable(self) -> bool:
        return self._file.readable()

    def seekable(self) -> bool:
        return self._file.seekable()

    def readinto(self, buffer: memoryview) -> int:
        with storage_faults():
            return self._file.readinto(buffer)

    def write(self, data: bytes) -> int:
        with storage_faults():
            return self._file.write(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        with storage_faults():
            size = self._file.size()
            position = (
                offset
                + {io.SEEK_SET: 0, io.SEEK_CUR: self._file.tell(), io.SEEK_END: size}[
                    whence
                ]
            )
            if 0 <= position <= size:
                return self._file.seek(position)
        raise OSError(f"position {position} lies outside of the file")

    def close(self) -> None:
        super().close()
        with storage_faults():
            self._file.close()
