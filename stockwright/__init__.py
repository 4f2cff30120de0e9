"""Supply planning on Spark: a monthly demand forecast, a daily stock projection, and the
supporting data loads, audits, reports and plans."""

__version__ = "0.1.0"
