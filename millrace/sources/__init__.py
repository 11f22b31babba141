"""Reading and writing: declared schemas, file formats, warehouses and intermediate tables."""
