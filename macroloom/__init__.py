"""Apache Spark jobs for economic time series and their vintages, catalog and maps."""

from macroloom.explorer import Database
from macroloom.session import build_session
from macroloom.sources.output import Table

__all__ = ["Database", "Table", "build_session"]
