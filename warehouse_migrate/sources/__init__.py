"""Readers and writers: catalog snapshots, warehouse tables and copies, reports and scripts."""
