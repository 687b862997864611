"""Inject a job failure after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from hireledger.folders import Folder


class SimulatedCrash(BaseException):
    """Simulates process termination, bypassing ``except Exception`` handlers."""


@contextmanager
def stop_before_publishing(
    name: str, error: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Raise ``error`` instead of committing to any folder named ``name``."""
    original_add = Folder.add

    def add_or_raise(folder: Folder, file_name: str, text: str) -> bool:
        if folder.absolute().endswith(f"/{name}/_commits"):
            raise error(f"stopped before publishing {name}")
        return original_add(folder, file_name, text)

    with patch.object(Folder, "add", add_or_raise):
        yield
