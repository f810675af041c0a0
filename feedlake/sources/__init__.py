"""Reads and writes of the lake layers: landing text, quarantine, bronze,
silver and gold tables, all addressed by Hadoop paths under one root."""
