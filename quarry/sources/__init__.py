"""Sources: stored tables, landing files, fixed-width and Hive text files, specs."""
