"""Sync warehouse tables with a changing source using Apache Spark."""

from lockstep.entities import COMPANIES, CONTACTS, Entity
from lockstep.errors import CountMismatch, SyncError, TooManyDeletions, UnknownFeed
from lockstep.operators.state import Cadence, Mode
from lockstep.operators.versions import VersionOrder
from lockstep.plans.run import REPAIRING_OPTIONS, SyncOptions, SyncReport
from lockstep.plans.sync import sync_all, sync_entity
from lockstep.sources.feed_log import FeedLog
from lockstep.sources.inputs import DataFolder, Source
from lockstep.sources.warehouse import Warehouse

__all__ = [
    "COMPANIES",
    "CONTACTS",
    "REPAIRING_OPTIONS",
    "Cadence",
    "CountMismatch",
    "DataFolder",
    "Entity",
    "FeedLog",
    "Mode",
    "Source",
    "SyncError",
    "SyncOptions",
    "SyncReport",
    "TooManyDeletions",
    "UnknownFeed",
    "VersionOrder",
    "Warehouse",
    "sync_all",
    "sync_entity",
]
