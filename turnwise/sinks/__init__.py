"""Writers for versioned output directories, date-partitioned tables and ordered XML documents."""
