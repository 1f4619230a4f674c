"""Writers: refined table, changelog, day markers, topic and store export."""
