"""orderlake: Spark jobs that turn messy, versioned order feeds into reliable tables and revenue figures."""

__version__ = "0.1.0"
