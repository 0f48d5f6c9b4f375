"""Logical plans shared by reports, jobs and streams, written as DataFrame transformations."""
