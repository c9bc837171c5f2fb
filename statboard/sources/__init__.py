"""Reading and writing tables, and the shared folder jobs write into."""
from statboard.sources.scratch import shared_folder

__all__ = [
    "shared_folder",
]
