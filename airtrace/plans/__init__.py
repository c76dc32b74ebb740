"""Batch jobs that read raw readings and write snapshot folders, the snapshot store and manifests."""
