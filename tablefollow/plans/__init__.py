"""Plans for copying a backlog: pages, chunks, parallel ranges and catch-up estimates."""
