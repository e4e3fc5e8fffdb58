"""Receipt warehouse loading, data-quality checks and analytics on PySpark."""

from tillroll.session import build_session
from tillroll.sources.editions import Editions
from tillroll.sources.tables import Source, Tables

__all__ = ["Editions", "Source", "Tables", "build_session"]
