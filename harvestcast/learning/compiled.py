"""Compile the package's Java sources with Spark's bundled Janino compiler, so no JDK is needed."""

import tempfile
from functools import cache
from importlib.resources import files
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from py4j.java_gateway import JavaObject
from pyspark import SparkContext, SparkFiles

_compile_lock = Lock()


@cache
def _compile_java_source(context: SparkContext, source: str) -> JavaObject:
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files(__package__).joinpath(f"{source}.java").read_text())
    jar_path = Path(
        tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), f"harvestcast-{source}.jar"
    )
    with ZipFile(jar_path, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    context._jsc.addJar(jar_path.as_uri())
    return compiler.getClassLoader()


def create_java_instance(context: SparkContext, class_name: str) -> JavaObject:
    """Instantiate the named Java class, compiling it and distributing the JAR to executors on first use."""
    with _compile_lock:
        class_loader = _compile_java_source(context, class_name.partition("$")[0])
    return class_loader.loadClass(f"harvestcast.{class_name}").newInstance()
