SELECT path, process, size_bytes FROM files
