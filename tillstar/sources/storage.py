"""Object-storage addresses as Hadoop URIs."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

_VIRTUAL_HOST = re.compile(r"^https?://([^./]+)\.s3[.-]([a-z0-9-]+\.)?amazonaws\.com/(.*)$")
_PATH_STYLE = re.compile(r"^https?://s3[.-]([a-z0-9-]+\.)?amazonaws\.com/([^/]+)/(.*)$")


def to_hadoop_uri(address: str) -> str:
    """Map ``s3://`` and Amazon S3 HTTPS addresses to ``s3a://bucket/key``; others pass through."""
    if address.startswith("s3://") or address.startswith("s3n://"):
        return "s3a://" + address.split("://", 1)[1]
    m = _VIRTUAL_HOST.match(address)
    if m:
        return f"s3a://{m.group(1)}/{m.group(3)}"
    m = _PATH_STYLE.match(address)
    if m:
        return f"s3a://{m.group(2)}/{m.group(3)}"
    return address


def file_ends(spark: SparkSession, address: str, size: int) -> Iterator[tuple[str, bytes]]:
    """Each file at ``address`` (a file, a folder or a pattern) that holds anything, with its last bytes.

    Files that Spark's readers skip are skipped here too, as are compressed ones,
    whose reader notices a missing end itself.
    """
    jvm = spark.sparkContext._jvm
    path, conf = jvm.org.apache.hadoop.fs.Path(to_hadoop_uri(address)), spark.sparkContext._jsc.hadoopConfiguration()
    fs, codecs = path.getFileSystem(conf), jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    for top in fs.globStatus(path) or []:
        found = fs.listFiles(top.getPath(), True)
        while found.hasNext():
            file = found.next()
            if not file.getLen() or file.getPath().getName()[0] in "._" or codecs.getCodec(file.getPath()):
                continue
            stream = fs.open(file.getPath())
            try:
                stream.seek(max(0, file.getLen() - size))
                yield file.getPath().toString(), bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
            finally:
                stream.close()
