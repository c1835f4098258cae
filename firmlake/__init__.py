"""firmlake: a Bronze/Silver/Gold data lake for a registry of companies and their partners."""

__version__ = "0.1.0"
