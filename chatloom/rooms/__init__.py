"""Rooms: the directory, histories, page requests and changes to the room table."""
