"""Jobs: one function per job taking a session and the folder of landed tables."""
