"""End-to-end jobs that read named tables from a folder and run one analysis each."""
