"""Load, model and analyse video creators and their posts on Apache Spark."""

from reelmill.session import build_session
from reelmill.storage.lake import Lake

__all__ = ["Lake", "build_session"]
