"""Conversion funnels and controlled experiments on Spark."""

from liftframe.design import Design
from liftframe.session import create_session
from liftframe.shop import Shop

__all__ = ["Design", "Shop", "create_session"]
