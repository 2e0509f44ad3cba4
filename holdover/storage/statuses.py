"""Fetch Hadoop directory listings from the JVM in columnar pages.

Reading the fields of one file status takes seven Py4J round trips, which costs far more than the listing
itself. Instead, the getters are applied to a whole page inside the JVM and each column is returned as JSON.
"""

import json
from collections.abc import Iterator
from functools import cache

from py4j.java_gateway import JavaGateway, JavaObject

STATUSES_PER_PAGE = 5_000

HADOOP = "org.apache.hadoop.fs"
COLLECTIONS = "org.apache.commons.collections4"


class StatusReader:
    """Reads Hadoop ``FileStatus`` iterators, keeping one page in memory at a time."""

    def __init__(self, gateway: JavaGateway):
        jvm = gateway.jvm
        invoke = gateway.jvm.java.lang.invoke
        handles = invoke.MethodHandles
        load_class = jvm.java.lang.Class.forName

        def get_handle(class_name: str, method_name: str) -> JavaObject:
            method = load_class(f"{HADOOP}.{class_name}").getMethod(
                method_name, gateway.new_array(jvm.java.lang.Class, 0)
            )
            return handles.publicLookup().unreflect(method)

        def to_transformer(handle: JavaObject) -> JavaObject:
            return invoke.MethodHandleProxies.asInterfaceInstance(
                load_class(f"{COLLECTIONS}.Transformer"), handle
            )

        has_next = get_handle("RemoteIterator", "hasNext")
        get_next = get_handle("RemoteIterator", "next")
        signature = invoke.MethodType.methodType(
            *map(load_class, ["java.lang.Object", f"{HADOOP}.RemoteIterator"])
        )
        self._next_or_null = to_transformer(
            handles.guardWithTest(has_next, get_next, handles.empty(signature))
        )
        name_getter = handles.filterReturnValue(
            get_handle("FileStatus", "getPath"), get_handle("Path", "getName")
        )
        status_getters = (
            get_handle("FileStatus", method)
            for method in ("isDirectory", "getModificationTime", "getLen")
        )
        self._fields = [
            to_transformer(handle) for handle in (name_getter, *status_getters)
        ]
        self._map = getattr(jvm, f"{COLLECTIONS}.CollectionUtils").collect
        self._repeat = jvm.java.util.Collections.nCopies
        self._to_json = (
            jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsBytes
        )

    def read(self, statuses: JavaObject) -> Iterator[tuple[str, bool, int, int]]:
        """Yield ``(name, is_dir, mtime_ms, length)`` for each file status."""
        while statuses.hasNext():
            page = self._map(
                self._repeat(STATUSES_PER_PAGE, statuses), self._next_or_null
            )
            page.removeAll(self._repeat(1, None))
            yield from zip(
                *(
                    json.loads(self._to_json(self._map(page, field)))
                    for field in self._fields
                ),
                strict=True,
            )


@cache
def status_reader(gateway: JavaGateway) -> StatusReader:
    """Return the cached reader for a JVM gateway."""
    return StatusReader(gateway)
