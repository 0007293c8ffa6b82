"""Open files inside tasks, for readers that need parts of a file that Spark's data sources do not expose."""

import re
import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle


def open_in_task(uri: str) -> pa.NativeFile:
    """A seekable file, given its encoded URI as Spark's `_metadata.file_path` has it."""
    file_system, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@%")
    )
    return file_system.open_input_file(path)


# Serialize this small module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
