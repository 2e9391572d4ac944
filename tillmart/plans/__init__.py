"""Jobs that write data: the three medallion layers, full refreshes, incremental loads and exports."""
